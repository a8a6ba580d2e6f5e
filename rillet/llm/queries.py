"""The corpus operators applied to whole stored tables: ``documents``, ``labels`` and ``embeddings``.

Each function takes the session and the folder that holds the tables.  Vocabulary files come from the folder in the
environment variable TOKENIZER_DIR; the driver reads them and sends them to the tasks.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import byte_bpe, jaccard, lattice_lm, licenses, merkle, minhash, nearest, packing, passages, topk, toxicity, whitening
from rillet.sources.tables import read_table

#: The exact answer of ``top_inner_products`` in DuckDB SQL.
TOP_INNER_PRODUCTS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, x -> floor(256 * x::DOUBLE)) AS v FROM embeddings
  WHERE len(embedding) > 0 AND len(list_filter(embedding, x -> x IS NULL OR NOT isfinite(x))) = 0
), s AS (
  SELECT q.vec_id AS query_id, r.vec_id, list_inner_product(q.v, r.v)::BIGINT AS score
  FROM v q JOIN v r ON q.vec_id <> r.vec_id WHERE q.vec_id % 50 = 0
), k AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score FROM s
)
SELECT * FROM k WHERE rank <= 5
"""


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(key: str, of: int) -> Column:
    """A share of rows that only their id decides: CRC-32 of the id as text, modulo ``of``."""
    return F.crc32(F.col(key).cast("string")) % of


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth one."""
    return nearest.search(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors of highest inner product, in steps of 1/256, for every fiftieth one."""
    return topk.search(topk.quantize(read_table(spark, root, "embeddings")), F.col("vec_id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), Path(vocabulary("word_bpe_49k.json")).read_text())


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return minhash.near_duplicates(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.scan(read_table(spark, root, "documents"))


def byte_pair_codes(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    derive = lambda ids, encoder: (len(ids), digest(" ".join(map(str, ids)).encode()), digest(encoder.decode(ids)))
    return byte_bpe.map_ids(read_table(spark, root, "documents"), ranks, derive, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents by a model that learns from nine tenths of them."""
    pieces = lattice_lm.read_pieces(vocabulary("piece_bpe_32k.model"))
    scored = lattice_lm.score(read_table(spark, root, "documents"), pieces, remainder("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model that learns from two thirds of the labelled documents."""
    return toxicity.fit(docs, labels, remainder("doc_id", 3) != 1)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, and whether it counts as toxic."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof for every document, and whether it still holds after half of them lost their line feeds."""
    fields = lambda text: merkle.digest("doc_id", "source", "lang", "n_chars", text)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = read_table(spark, root, "documents").select("doc_id", "source", fields(F.col("text")).alias("leaf"), fields(altered).alias("found"))
    proven = merkle.manifest(leaves, "doc_id", "source", "leaf")
    folded = proven.select("row.doc_id", "row.leaf", "subroot", "root", merkle.proof_digest("steps").alias("proof_sha256"), merkle.fold("row.found", "steps").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def jaccard_join(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by sharing 85 % of their four-word runs or more."""
    return jaccard.jaccard_components(read_table(spark, root, "documents"))
