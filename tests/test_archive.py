"""The hourly archive: merging its files never changes what readers see."""

from collections import Counter

import pytest
from pyspark.errors import ParseException

from rillet.sources import archive

ROWS = [(i, f"2024-03-09--0{i % 3}", None if i % 7 == 0 else {"k": str(i)}) for i in range(90)]


@pytest.fixture
def landed(spark, scratch):
    frame = spark.createDataFrame(ROWS, "n long, bucket string, info map<string,string>")
    for low in range(0, 90, 30):
        archive.append(frame.where(f"n BETWEEN {low} AND {low + 29}").repartition(3), scratch)
    return frame.drop("bucket").schema


def seen(spark, root, schema):
    return Counter((r.n, r.bucket, str(r.info)) for r in archive.read_archive(spark, root, schema).collect())


def files_of(spark, root, schema):
    return sorted((r.bucket, r.file) for r in archive.read_archive(spark, root, schema).select("bucket", "file").distinct().collect())


def test_merging_keeps_rows_and_leaves_one_file_a_bucket(spark, scratch, landed):
    want = Counter((n, bucket, str(info)) for n, bucket, info in ROWS)
    before = archive.read_archive(spark, scratch, landed)
    assert seen(spark, scratch, landed) == want and len(files_of(spark, scratch, landed)) > 9
    assert archive.merge_files(spark, scratch, landed, at_once=1) > 1  # one bucket, then the job stops
    assert seen(spark, scratch, landed) == want
    while archive.merge_files(spark, scratch, landed):
        pass
    after = files_of(spark, scratch, landed)
    assert seen(spark, scratch, landed) == want and len(after) == 3
    assert archive.merge_files(spark, scratch, landed) == 0 and files_of(spark, scratch, landed) == after
    assert before.count() == 90  # a reader from before the merge still has its files


def test_a_merge_that_dies_before_its_log_entry_is_invisible(spark, scratch, landed, monkeypatch):
    want = seen(spark, scratch, landed)
    live = archive.live_files(spark, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(archive, "live_files", lambda *_: live)
        patch.setattr(archive, "LOG", "no type")  # the entry can't be written
        with pytest.raises(ParseException):
            archive.merge_files(spark, scratch, landed)
    assert seen(spark, scratch, landed) == want and len(files_of(spark, scratch, landed)) > 9
    assert archive.merge_files(spark, scratch, landed) > 9
    assert seen(spark, scratch, landed) == want and len(files_of(spark, scratch, landed)) == 3


def test_new_small_files_join_merged_ones_and_large_buckets_keep_several(spark, scratch, landed):
    archive.merge_files(spark, scratch, landed)
    archive.append(spark.createDataFrame([(500, "2024-03-09--01", None)], "n long, bucket string, info map<string,string>"), scratch)
    assert archive.merge_files(spark, scratch, landed) == 2 and len(files_of(spark, scratch, landed)) == 3
    archive.append(spark.range(200_000).selectExpr("id AS n", "'x' AS bucket", "map('k', string(rand(3))) AS info").repartition(40), scratch)
    assert archive.merge_files(spark, scratch, landed, target=1 << 20) == 40
    parts = [file for bucket, file in files_of(spark, scratch, landed) if bucket == "x"]
    assert 2 <= len(parts) <= 8 and sum(seen(spark, scratch, landed).values()) == 200_091
    assert archive.merge_files(spark, scratch, landed, target=1 << 20) == 0
