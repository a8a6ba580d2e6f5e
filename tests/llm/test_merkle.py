"""Merkle manifests against trees built in plain Python, with odd rows among the leaves."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from rillet.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, arity=3):
    """The root, and for each leaf the siblings before and after its path, from the leaf upwards."""
    proofs, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        above, groups = [], []
        for low in range(0, len(leaves), arity):
            run = leaves[low : low + arity]
            for k in range(len(run)):
                for i in under[low + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(sha("".join(run)))
            groups.append(sum(under[low : low + arity], []))
        leaves, under = above, groups
    return leaves[0], proofs


def plain(rows):
    """(id, leaf, subroot, root, proof) of each (id, group, text)."""
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = defaultdict(list)
    for key, group, text in rows:
        groups[group].append((key is not None, key or 0, sha(field(key) + field(group) + field(text)), key))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf for _, _, leaf, _ in sorted(groups[name], key=lambda r: r[:3])]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        subroot, proofs = trees[name]
        for (_, _, leaf, key), proof in zip(sorted(groups[name], key=lambda r: r[:3]), proofs):
            out.append((key, leaf, subroot, root, sha("".join(a + b for a, b in proof + top))))
    return sorted(out, key=repr)


def found(spark, rows):
    table = spark.createDataFrame([(*row, "kept") for row in rows], "id long, grp string, text string, node string")
    proven = merkle.manifest(table.withColumn("leaf", merkle.digest("id", "grp", "text")), "id", "grp", "leaf")
    assert proven.where(merkle.fold("row.leaf", "steps") != F.col("root")).count() == 0
    assert proven.where(merkle.fold(F.sha2(F.lit("other"), 256), "steps") == F.col("root")).count() == 0
    assert proven.where("row.node <> 'kept'").count() == 0
    return sorted(map(tuple, proven.select("row.id", "row.leaf", "subroot", "root", merkle.proof_digest("steps")).collect()), key=repr)


def test_manifest_equals_plain_trees(spark):
    rows = [(i * 7 % 101, "hot", f"text {i}\n") for i in range(101)]
    rows += [(i, f"group {i % 4}", "same") for i in range(200, 230)]
    rows += [(500, None, None), (501, None, ""), (None, "hot", "no id"), (502, "", "empty name"), (503, "é", "long " * 50_000)]
    rows += [(7, "hot", "same id"), (7, "hot", "same row"), (7, "hot", "same row")]
    assert found(spark, rows) == plain(rows)


def test_small_tables(spark):
    one = [(1, "a", "x")]
    assert found(spark, one) == plain(one)
    pair = [(1, "a", "x"), (2, "b", "x")]
    assert found(spark, pair) == plain(pair)
    single = [(i, "a", str(i)) for i in range(10)]
    assert found(spark, single) == plain(single)
    assert found(spark, []) == []
