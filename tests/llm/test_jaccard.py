"""The Jaccard join against all pairs of sets, on invented texts with copies, near copies, common lines and odd rows."""

import random
import re

import numpy as np
import pytest

from rillet.llm import jaccard


def plain(rows, words=4, percent=85):
    """(id, number of n-grams, smallest id reachable), by comparing all pairs."""
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[key] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    keys, root = sorted(sets), {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return sorted((key, len(sets[key]), find(key)) for key in keys)


def texts(seed, hot=150):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(60))
    line = " ".join(word() for _ in range(12))
    rows, first = [], [" ".join(word() for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    for text in [*first, first[0], first[1].upper(), "  ".join(first[2].split())]:
        rows.append(text)
    for _ in range(hot):  # near copies of one text, some of them only linked through others
        edited = (first[3] + " " + " ".join(first[4].split()[:80])).split()
        for _ in range(rng.randrange(0, 9)):
            edited[rng.randrange(len(edited))] = word()
        rows.append(" ".join(edited))
    for _ in range(hot):  # a common line and little else
        rows.append(line + " " + " ".join(word() for _ in range(rng.randrange(0, 5))))
    rows += [None, "", " \n ", "one", "one", "ONE", "one two three", "é " * 3000, "é " * 3000 + "x"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_all_pairs(spark, seed):
    rows = texts(seed)
    table = spark.createDataFrame([(*row, b"x") for row in rows], "doc_id long, text string, copy binary")
    got = jaccard.jaccard_components(table)
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_rows_without_an_id_are_left_out_and_repeated_ones_kept(spark):
    rows = texts(3, hot=20)
    table = spark.createDataFrame([*rows, *rows[::3], (None, rows[0][1]), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, jaccard.jaccard_components(table).collect())) == sorted([*plain(rows), *plain(rows)[::3]])


def test_both_sides_of_measured_pairs_come_from_one_shuffle_of_the_sets(spark, tmp_path):
    number = lambda *values: np.array(values, np.uint32).tobytes()
    spark.createDataFrame([(1, number(1, 2, 3)), (2, number(2, 3, 4, 5)), (3, number(9))], "id long, elements binary").write.parquet(str(tmp_path / "sets"))
    pairs = spark.createDataFrame([(2, 1), (3, 1)], "id long, pivot long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jaccard.distances(pairs, spark.read.parquet(str(tmp_path / "sets")))
        assert sorted(map(tuple, found.collect())) == [(2, 1, 2, 5), (3, 1, 0, 4)]
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cells_of_a_region_lose_no_link():
    """Many clusters in one region: it is divided by pivots, and sets of different clusters stay apart."""
    rng = np.random.default_rng(4)
    centres = [rng.integers(0, 2**60, 80).astype(np.uint64) for _ in range(8)]
    sets = [np.unique(np.concatenate([centres[i % 8][rng.random(80) < 0.97], rng.integers(0, 2**60, 3).astype(np.uint64)])) for i in range(600)]
    links = jaccard.join_region(sets, 300, np.arange(300), 0.85)
    alike = lambda a, b: len(np.intersect1d(a, b)) >= 0.85 * len(np.union1d(a, b))
    assert all(alike(sets[i], sets[j]) for i, j in links)
    linked = {i for i, _ in links}
    assert linked == {i for i in range(300, 600) if any(alike(sets[i], other) for other in sets[:300])}


def test_empty_table(spark):
    assert jaccard.jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
