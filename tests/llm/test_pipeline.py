"""The corpus pipeline's stages on made-up documents: toxic texts, copies, shared passages, and odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

RNG = random.Random(5)


def prose(n):
    """Made-up words."""
    return " ".join("".join(RNG.choice(["ta", "ri", "mo", "sel", "nk"]) for _ in range(RNG.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base, passage = prose(200), prose(80)
    texts = [base, base, base.replace(" ", "  "), " ".join([*base.split()[:100], "other", *base.split()[101:]]), prose(100) + " " + passage, passage + " " + prose(100), None, "", "x", prose(6000)]
    rows = [(i, text, "en", "s", len(text or ""), "extra") for i, text in enumerate(texts)]
    bad = ["vilest", "scumlike", "wretches"]
    rows += [(100 + i, " ".join([prose(8), *(RNG.choice(bad) for _ in range(6 * (i % 2)))]), "en", "s", 50, "extra") for i in range(400)]
    root = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, lang string, source string, n_chars long, class_id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(100 + i, 0, i % 2) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_what_they_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, tables)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns and set(range(10)) <= ids
    toxic = set(range(101, 500, 2))
    assert len(ids & toxic) <= 4 and len(ids - toxic) >= 200
    some = kept.where("doc_id < 10")
    once = corpus_pipeline.drop_near_duplicates(spark, some, tables)
    assert sorted(r.doc_id for r in once.collect()) == [0, 4, 5, 6, 8, 9] and once.columns == docs.columns
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, once, tables).collect()}
    before = {r.doc_id: r for r in once.collect()}
    assert {i for i in cut if cut[i].text != before[i].text} == {5} and len(cut[5].text.split()) in range(95, 103)
    assert cut[5].n_chars == len(cut[5].text)


def test_whole_pipeline_packs_every_token(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    fill = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048 and {0, 4, 5, 8, 9} <= {r.doc_id for r in packed}


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rows_without_an_id_and_repeated_ids(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    nameless = docs.where("doc_id IN (0, 4, 5, 101, 103)").withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.drop_toxic(spark, docs.unionAll(nameless), tables)
    assert kept.where("doc_id IS NULL").count() == 3
    texts = {r.doc_id: r.text for r in docs.where("doc_id < 10").collect()}
    some = docs.where("doc_id IN (4, 8)").unionAll(docs.where("doc_id IN (4, 8)")).unionAll(nameless.where("text IS NOT NULL"))
    once = corpus_pipeline.drop_near_duplicates(spark, some, tables)
    named = [r for r in once.collect() if r.text in texts.values()]
    assert once.columns == docs.columns and sorted((r.doc_id or -1, r.text) for r in named) == sorted([(4, texts[4]), (8, texts[8]), (-1, texts[0]), (-1, texts[5])])
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, once.where(F.col("text").isin(texts[4], texts[5])), tables).collect()}
    assert cut[4] == texts[4] and len(cut[None].split()) in range(95, 103)
