"""Column expressions on small built rows, including odd ones."""

from pyspark.sql import functions as F

from rillet.functions import decode_utf8, java_split, null_text, strict_int, strict_long, upper_text


def test_java_split_cases(spark):
    rows = [("a b  ",), (" a  b",), ("",), ("  ",), ("a \n",), (None,), ("a\tb c",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(java_split("s", " ")).collect()]
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], ["a", "\n"], None, ["a\tb", "c"]]


def test_java_split_commas(spark):
    df = spark.createDataFrame([("1,2,,",), (",,",), (",a",)], "s string")
    got = [r[0] for r in df.select(java_split("s", ",")).collect()]
    assert got == [["1", "2"], [], ["", "a"]]


def test_strict_numbers(spark):
    vals = ["7", "007", " 7", "+7", "-3", "", "x", "2147483648", "9223372036854775807", "9223372036854775808"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = df.select(strict_int("s").alias("i"), strict_long("s").alias("l")).collect()
    assert [r.i for r in got] == [7, 7, None, None, -3, None, None, None, None, None]
    assert [r.l for r in got] == [7, 7, None, None, -3, None, None, 2147483648, 9223372036854775807, None]


def test_decode_replaces_each_invalid_byte(spark):
    df = spark.createDataFrame([(b"a\xff\xfeb",), (b"",), (b"caf\xc3\xa9",)], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got == ["a��b", "", "café"]


def test_decode_replaces_each_byte_of_a_cut_off_sequence(spark):
    # deliberately corrupted text, made up for this test
    bad = [b"\xe2\x82", b"\xe2\x82\xacx\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b"a" * 300_000 + b"\xff" + "é".encode() * 100_000, None]
    got = [r[0] for r in spark.createDataFrame([(b,) for b in bad], "b binary").select(decode_utf8("b")).collect()]
    r = "\ufffd"
    assert got == [r * 2, "€x" + r * 3, r * 3, r * 2, "a" * 300_000 + r + "é" * 100_000, None]


def test_upper_full_mapping(spark):
    df = spark.createDataFrame([("straße",), ("ｖｉｅｗ​",), (" x\t",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(upper_text("s")).collect()]
    assert got == ["STRASSE", "ＶＩＥＷ​", " X\t", None, ""]


def test_null_text(spark):
    df = spark.createDataFrame([(1, None), (None, "a")], "n bigint, s string")
    got = [r[0] for r in df.select(F.concat_ws(",", null_text("n"), null_text("s"))).collect()]
    assert got == ["1,null", "null,a"]
