"""Row-wise operators: map, filter, flat map, parse, conform, encode, route.

Each is a projection or filter over ``Column`` expressions, so it works the
same on batch and streaming DataFrames, needs no shuffle, and keeps filters
and column pruning visible to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.functions import (
    decode_utf8,
    field,
    java_split,
    ms_to_ts,
    null_text,
    strict_int,
    strict_long,
    upper_text,
)
from rillet.functions.text import _regex_quote

# Valid epoch-millisecond range of a Spark timestamp (years 0001 to 9999).
_MIN_TS_MS = -62135596800000
_MAX_TS_MS = 253402300799999


def upper_column(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row out per row in: ``column`` upper-cased by full Unicode mapping."""
    return df.select(*keep, upper_text(column).alias(column))


def keep_even(df: DataFrame, column: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose integer ``column`` is even (negative evens too); nulls dropped."""
    c = F.col(column)
    out = df.filter(c.isNotNull() & (c % 2 == 0))
    return out.select(*keep) if keep else out


def tokens(
    df: DataFrame, id_col: str, text_col: str, sep: str = " ",
    pos_name: str = "pos", token_name: str = "word",
) -> DataFrame:
    """One row per token of ``text_col`` split Java-style on ``sep``, with position."""
    return df.select(
        id_col, F.posexplode(java_split(text_col, sep)).alias(pos_name, token_name)
    )


def line_fields(lines: DataFrame, names: Sequence[str], keep: Sequence[str] = (), sep: str = ",", line: str = "line") -> DataFrame:
    """Fields of each line by position, as text; an empty field is null, and the last one takes all that is left."""
    parts = F.split(line, _regex_quote(sep), len(names))
    return lines.select(*keep, *[F.when(field(parts, i) != "", field(parts, i)).alias(name) for i, name in enumerate(names)])


def decoded_messages(topic: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Message values decoded as UTF-8 (invalid bytes become U+FFFD) as ``line``."""
    return topic.select(*keep, decode_utf8("value").alias("line"))


def parse_event_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``guid,sessionId,eventId,timeStamp[,extra...]`` lines into typed columns.

    Adds ``is_valid``: at least four comma-separated fields (trailing empty
    fields dropped), fields 0 and 3 strict 64-bit integers and field 1 a
    strict 32-bit integer.  Typed columns are null on rejected lines.
    """
    parts = java_split(line_col, ",")
    staged = lines.withColumn("_p", parts)
    guid = strict_long(field(F.col("_p"), 0))
    sid = strict_int(field(F.col("_p"), 1))
    ts = strict_long(field(F.col("_p"), 3))
    ok = (F.size("_p") >= 4) & guid.isNotNull() & sid.isNotNull() & ts.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return staged.select(
        *[c for c in lines.columns],
        ok.alias("is_valid"),
        F.when(ok, guid).alias("guid"),
        F.when(ok, sid).alias("session_id"),
        F.when(ok, field(F.col("_p"), 2)).alias("event_id"),
        F.when(ok, ts).alias("time_stamp"),
    )


def parse_records(topic: DataFrame) -> DataFrame:
    """Typed event columns and a validity flag for every message of a topic."""
    parsed = parse_event_lines(decoded_messages(topic))
    return parsed.select(
        "partition", "offset", "is_valid", "guid", "session_id", "event_id", "time_stamp"
    )


def event_time_from_field(topic: DataFrame, index: int = 3) -> DataFrame:
    """Event time from comma-separated field ``index`` (epoch ms, strict integer)."""
    ms = strict_long(field(java_split(decode_utf8("value"), ","), index))
    in_range = ms.between(_MIN_TS_MS, _MAX_TS_MS)
    return topic.select("partition", "offset", F.when(in_range, ms_to_ts(ms)).alias("event_time"))


def fields_of(df: DataFrame, schema: StructType, exprs: Mapping[str, Column], keep: Sequence[str] = ()) -> tuple[DataFrame, Column]:
    """``df`` with the fields of ``schema``, not yet cast, and the condition that all required ones are filled."""
    staged = df.select(*keep, *[exprs[f.name].alias(f.name) for f in schema.fields])
    filled = F.lit(True)
    for f in schema.fields:
        if not f.nullable:
            filled = filled & F.col(f.name).isNotNull()
    return staged, filled


def cast_fields(staged: DataFrame, schema: StructType) -> DataFrame:
    """Only the fields of ``schema``, in its types; those that have them already stay as they are."""
    have = {f.name: f.dataType.simpleString() for f in staged.schema.fields}
    return staged.select(*[
        F.col(f.name) if have[f.name] == f.dataType.simpleString() else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def conform(
    df: DataFrame,
    schema: StructType,
    exprs: Mapping[str, Column],
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Rename, reorder and cast ``df`` to ``schema``.

    ``exprs`` gives the expression for each target field; a cast that does not
    fit must yield null (use ``try_cast``).  A row is rejected when any field
    the schema marks non-nullable comes out null.  Returns (accepted, rejected);
    rejected rows carry the ``keep`` columns for tracing.
    """
    staged, filled = fields_of(df, schema, exprs, keep)
    return cast_fields(staged.filter(filled), schema), staged.filter(~filled).select(*keep)


def encode_lines(
    df: DataFrame, columns: Sequence[str], topic: str, sep: str = ",", charset: str = "UTF-8",
    key: Column | None = None, extra: Sequence[Column] = (),
) -> DataFrame:
    """Keyless topic messages: ``columns`` printed (null as ``null``) and joined.

    The value is the joined text encoded in ``charset``; nothing is trimmed,
    escaped or case-changed.
    """
    text = F.concat_ws(sep, *[null_text(c) for c in columns])
    return df.select(
        *extra,
        F.lit(topic).alias("topic"),
        (key if key is not None else F.lit(None).cast("binary")).alias("key"),
        F.encode(text, charset).alias("value"),
    )


def tag_even(df: DataFrame, column: str, even_tag: str = "even", other_tag: str = "main") -> DataFrame:
    """Tag each row with exactly one output name: even ``column`` or the rest."""
    c = F.col(column)
    return df.withColumn("tag", F.when(c % 2 == 0, F.lit(even_tag)).otherwise(F.lit(other_tag)))


def tee_raw_and_pair(topic: DataFrame) -> DataFrame:
    """Both outputs of a message tee from one read of the source.

    Every message yields a ``raw`` row with its decoded line; a message whose
    comma split (trailing empties dropped) has at least two fields also yields
    a ``parsed`` row with fields 0 and 1.  One ``explode`` over a two-element
    array makes both rows, so the source is scanned once.
    """
    line = decode_utf8("value")
    parts = java_split(line, ",")
    raw = F.struct(F.lit("raw").alias("tag"), line.alias("line"),
                   F.lit(None).cast("string").alias("f0"), F.lit(None).cast("string").alias("f1"))
    parsed = F.when(
        F.size(parts) >= 2,
        F.struct(F.lit("parsed").alias("tag"), F.lit(None).cast("string").alias("line"),
                 field(parts, 0).alias("f0"), field(parts, 1).alias("f1")),
    )
    return (
        topic.select("partition", "offset", F.explode(F.array(raw, parsed)).alias("o"))
        .filter(F.col("o").isNotNull())
        .select("partition", "offset", "o.tag", "o.line", "o.f0", "o.f1")
    )


def keyed_pairs(topic: DataFrame) -> DataFrame:
    """Message pairs keyed by raw id text, with the id parsed and event upper-cased.

    Keying happens on the text of field 0, before the integer parse, so ``7``
    and ``007`` are different keys; messages whose id is not a strict 32-bit
    integer, or with fewer than two fields, are absent.
    """
    parts = java_split(decode_utf8("value"), ",")
    staged = topic.select(
        "partition", "offset",
        F.when(F.size(parts) >= 2, field(parts, 0)).alias("key_text"),
        field(parts, 1).alias("_f1"),
    )
    out = staged.select(
        "partition", "offset", "key_text",
        strict_int("key_text").alias("id"), upper_text("_f1").alias("event"),
    )
    return out.filter(F.col("id").isNotNull())
