"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns them with its own decisions applied; the last
returns where their tokens go.  ``run`` stores what each stage returns under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import minhash, packing, passages, queries, toxicity
from rillet.session import run_dir
from rillet.sources.tables import read_table


#: Rows without an id are known by their text, as numbers from here on; ids of documents are smaller.
NAMELESS = 1 << 62


def named(docs: DataFrame) -> DataFrame:
    """Give rows without an id one that only their text decides."""
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NAMELESS) + F.shiftrightunsigned(F.xxhash64("text"), 2)))


def unnamed(docs: DataFrame, like: DataFrame) -> DataFrame:
    """Undo :func:`named` and return the columns of ``like``."""
    return docs.withColumn("doc_id", F.when(F.col("doc_id") < NAMELESS, F.col("doc_id")).cast(like.schema["doc_id"].dataType)).select(like.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose toxicity is 0.7 or more, each judged by its own text, with an id or without."""
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score(docs.select(F.struct("*").alias("row"), "text"), model, key="row")
    return scored.where("score < 0.7").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates keep the document of smallest id; those without an id come last.

    Of rows that share an id, one is kept.
    """
    rows = named(docs)
    others = minhash.near_duplicates(rows).where("doc_id <> class_id").select("doc_id")
    kept = rows.join(others, "doc_id", "left_anti")
    repeated = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unnamed(kept.join(repeated, "doc_id", "left_anti").unionByName(once), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too; ``n_chars``, if there, follows the text."""
    rows = named(docs)
    cut = unnamed(passages.cut_passages(rows, passages.repeated_passages(rows)), docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the tokens of all documents their places in sequences of 2,048."""
    return packing.pack_documents(docs, Path(queries.vocabulary("word_bpe_49k.json")).read_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
