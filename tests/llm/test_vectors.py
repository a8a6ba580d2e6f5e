"""Vector searches against all inner products, with unusable and repeated vectors among the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import nearest, topk


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    plain = rng.standard_normal((600, 12))
    plain[100:220] = plain[100]  # one vector many times over
    rows = [(i, v.tolist()) for i, v in enumerate(plain)]
    return rows + [(1000, None), (1020, [float("nan")] * 12), (1040, [None] * 12), (1060, [])]


def exact(rows, asked, k):
    ids, values = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i in ids[ids % asked == 0]:
        score = (values * values[ids == i][0]).sum(1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
        out[int(i)] = [(int(ids[j]), score[j]) for j in order]
    return out


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_top_inner_products_are_exact(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in vectors[:600]]
    assert found(topk.search(topk.quantize(table), F.col("vec_id") % 50 == 0, block=200)) == exact(whole, 50, 5)
    assert topk.search(topk.quantize(table.limit(0)), F.lit(True)).count() == 0


def test_nearest_vectors_are_mostly_found(spark, vectors):
    table = spark.createDataFrame([*vectors, (1080, [0.0] * 12)], "vec_id long, embedding array<double>")
    got, want = found(nearest.search(table, F.col("vec_id") % 20 == 0, group=100)), exact(vectors[:600], 20, 20)
    assert got.keys() == want.keys() and all(len(rows) == 20 for rows in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9
    assert [i for i, _ in got[100]] == [i for i, _ in want[100]]
    assert nearest.search(table.limit(0), F.lit(True)).count() == 0
