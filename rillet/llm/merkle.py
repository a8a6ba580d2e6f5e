"""A manifest that proves each row of a dataset: Merkle trees with a proof for every leaf.

Each group of rows (say, a source) has a tree of its own, and the roots of these are the leaves of a tree above them.
The trees grow level by level.  Proofs then come by pointer jumping: at first each node holds the siblings on the way to
its parent; joining the table of nodes with itself doubles the distance of the ancestor that a node points to and
appends the ancestor's siblings to its own.  So all leaves reach the root after a few joins, however high the trees are.

Digests are SHA-256 as lowercase hexadecimal text.  A node's digest is that of its children's digests, one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import run_dir

TOP = ""  # the tree above the groups' trees
BROADCAST = 8 << 20  # bytes of siblings that may be sent to every task


def digest(*columns: str | Column) -> Column:
    """SHA-256 of whole values: each after its length in bytes and a colon, null as a dash."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def proof_digest(steps: str | Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: str | Column, steps: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def numbered(rows: DataFrame, path: str, *order: str) -> DataFrame:
    """Add ``pos``, a row's place in its ``tree`` by ``order``, and ``n``, the tree's size.

    Rows are dealt by ranges of the order, so a tree of any size is spread over many tasks, and only counts of ranges
    are added up.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return rows.join(parts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift", *order)


def grow(nodes: DataFrame, path: str, arity: int) -> list[DataFrame]:
    """The levels above ``nodes``, each a table of parents with their children in ``run``.

    Nodes have ``tree``, ``pos``, ``n`` (nodes of their tree and level), ``digest``, ``node`` (an id), ``height`` and
    ``row``.  A tree ends with the level on which one node is left.
    """
    levels: list[DataFrame] = []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        place = lambda a, b: F.signum(a["pos"] - b["pos"]).cast("int")
        run = F.array_sort(F.collect_list(F.struct("pos", "digest", "node", "height", "row")), place).alias("run")  # at most ``arity``
        above = nodes.where("n > 1").groupBy("tree", F.expr(f"pos div {arity}").alias("pos"), F.expr(f"(n + {arity - 1}) div {arity}").alias("n")).agg(run)
        level = len(levels) + 1
        above.select(
            "tree", "pos", "n", "run",
            F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
            F.struct("tree", F.lit(level).alias("level"), "pos").alias("node"),
            (F.array_max("run.height") + 1).alias("height"),
            F.lit(None).cast(nodes.schema["row"].dataType).alias("row"),
        ).write.parquet(f"{path}-{level}")
        nodes = nodes.sparkSession.read.parquet(f"{path}-{level}")
        levels.append(nodes)
        most = -(-most // arity)
    return levels


def steps_up(parents: DataFrame, subroots: bool) -> DataFrame:
    """A row for each child: its parent ``up`` and in ``steps`` the siblings before and after it.

    Where the children are ``subroots``, the step also has the child's own digest.
    """
    child = parents.select(F.col("node").alias("up"), "run", F.posexplode("run").alias("i", "child"))
    text = lambda part: F.array_join(F.transform(part, lambda c: c["digest"]), "")
    step = F.struct(
        text(F.slice("run", 1, F.col("i"))).alias("before"),
        text(F.slice("run", F.col("i") + 2, F.size("run"))).alias("after"),
        (F.col("child.digest") if subroots else F.lit(None).cast("string")).alias("subroot"),
    )
    return child.select("child.node", "child.height", "child.row", "up", F.array(step).alias("steps"))


def jump(nodes: DataFrame, path: str, height: int) -> DataFrame:
    """Let the pointers of all leaves reach the root, ``height`` levels above the deepest; ``up`` is null at the root.

    In each round a node's pointer is followed by that of the ancestor it leads to.  Only nodes to which later rounds
    still lead go on.  They become few quickly, and are sent to all tasks once their siblings fit into ``BROADCAST``.
    """
    distance = 1
    while distance < height:
        upper = nodes.where(F.col("height") >= distance).select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        if upper.count() * distance * 400 <= BROADCAST:
            upper = F.broadcast(upper)
        lower = nodes.where((F.col("height") == 0) | (F.col("height") >= 2 * distance))
        moved = lower.where("up is not null").join(upper, "up").select("node", "height", "row", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"))
        nodes = moved.unionByName(lower.where("up is null"))
        distance *= 2
        if distance < height:
            nodes.write.parquet(f"{path}-{distance}")
            nodes = nodes.sparkSession.read.parquet(f"{path}-{distance}")
    return nodes.where("height = 0")


def manifest(rows: DataFrame, key: str, group: str, leaf: str, arity: int = 3) -> DataFrame:
    """All columns of ``rows`` in the struct ``row``, with ``steps`` (the proof), ``subroot`` and ``root``.

    ``leaf`` names the column with each row's digest.  A group's leaves stand by ``key``, nulls first; rows that share a
    key stand by their digests, so equal rows give equal trees in any order.  The groups' roots stand by the bytes of the
    group's name as text, null first.  Every ``arity`` neighbours have a parent, the last ones of a level also if they
    are fewer, even one.  A group of one row has that row's digest as its root; of a single group the root is that of
    all.  An empty table has no manifest rows.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before ":"
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("_key"), F.col(leaf).alias("_leaf"), F.struct(*rows.columns).alias("row"))
    leaves.write.parquet(f"{path}/rows")
    leaves = numbered(spark.read.parquet(f"{path}/rows"), f"{path}/order", "_key", "_leaf")
    node = F.struct("tree", F.lit(0).alias("level"), "pos")
    leaves = leaves.select("tree", "pos", "n", F.col(f"row.{leaf}").alias("digest"), node.alias("node"), F.lit(0).alias("height"), "row")
    leaves.write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")

    levels = grow(leaves, f"{path}/level", arity)
    tops = leaves.where("n = 1")
    for level in levels:
        tops = tops.unionByName(level.where("n = 1").drop("run"))
    tops = tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("_group"), "digest", "node", "height", "row")
    numbered(tops, f"{path}/groups", "_group").write.parquet(f"{path}/subroots")
    tops = spark.read.parquet(f"{path}/subroots")
    above = grow(tops, f"{path}/top", arity)
    root = (above[-1] if above else tops).select("digest", "node", "height").first()
    if root is None or root.height == 0:  # no row, or one that is the root itself
        none = F.array().cast("array<struct<before:string,after:string,subroot:string>>")
        return leaves.select("row", none.alias("steps"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))

    links = None
    for number, level in enumerate([*levels, *above]):
        part = steps_up(level, subroots=number == len(levels))
        links = part if links is None else links.unionByName(part)
    at_root = (F.col("up.tree") == root.node.tree) & (F.col("up.level") == root.node.level) & (F.col("up.pos") == root.node.pos)
    links.withColumn("up", F.when(~at_root, F.col("up"))).write.parquet(f"{path}/links")
    proven = jump(spark.read.parquet(f"{path}/links"), f"{path}/jump", root.height)
    subroot = F.coalesce(F.array_max("steps.subroot"), F.lit(root.digest))  # one step at most has it
    return proven.select("row", "steps", subroot.alias("subroot"), F.lit(root.digest).alias("root"))
