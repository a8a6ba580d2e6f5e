"""Text expressions: splitting, decoding, strict number parsing, printing.

Everything here builds a ``Column``.  All but the compatibility form, which Spark has no function for, stay inside
whole-stage codegen.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _regex_quote(sep: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in sep)


def java_split(col: Column | str, sep: str) -> Column:
    """Split on a literal separator the way Java's ``String.split`` does.

    Trailing empty tokens are dropped, so a value made only of separators gives
    an empty array; leading and inner empty tokens stay; an empty value gives
    one empty token.  Spark's ``split`` keeps trailing empties, hence the
    stripping of a trailing separator run first (anchored at the very end).
    """
    c = F.col(col) if isinstance(col, str) else col
    q = _regex_quote(sep)
    stripped = F.regexp_replace(c, f"(?:{q})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


def field(tokens: Column, i: int) -> Column:
    """Zero-based token ``i``, null when the array is shorter."""
    return F.get(tokens, i)


# Valid UTF-8 sequences (Unicode standard, table 3-7), then one byte that starts none.
_STRAY_BYTE = (
    r"\G((?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*+)"
    r"[\x80-\xFF]"
)


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8; each byte outside a valid sequence becomes U+FFFD.

    Only malformed values are repaired: read as ISO-8859-1 their bytes are
    characters, so a pattern can step over valid sequences and replace the
    single bytes between them.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    stray = F.regexp_replace(F.decode(c.cast("binary"), "ISO-8859-1"), _STRAY_BYTE, "$1\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(stray, "ISO-8859-1").cast("string"))


_DECIMAL = r"^-?[0-9]+\z"


def strict_long(col: Column | str) -> Column:
    """64-bit integer from text written as an optional minus and digits only.

    Leading zeros are allowed; spaces, plus signs and overflow give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_DECIMAL), c.try_cast("bigint"))


def strict_int(col: Column | str) -> Column:
    """32-bit counterpart of :func:`strict_long`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_DECIMAL), c.try_cast("int"))


def upper_text(col: Column | str) -> Column:
    """Unicode default full upper-case mapping, independent of locale (ß -> SS)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(F.upper(F.collate(c, "UNICODE")), "UTF8_BINARY")


def null_text(col: Column | str) -> Column:
    """Value as text the way string concatenation prints it: null as ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


def tidy_name(column: str) -> Column:
    """An event's name in lower case, without the white space that some clients put around it."""
    return F.lower(F.btrim(F.col(column), F.lit(" \t\r\n")))


# Unicode property White_Space, and the zero-width space.
BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\u200b"


def compatible(column: str) -> Column:
    """Text in Unicode form NFKC, where full-width letters and ligatures are plain ones."""

    @F.arrow_udf("string")
    def nfkc(values: pa.Array) -> pa.Array:
        distinct = values.dictionary_encode()  # names repeat; Arrow's own function leaves marks apart from letters
        return pa.array([normalize("NFKC", name) for name in distinct.dictionary.to_pylist()], pa.string()).take(distinct.indices)

    return nfkc(F.col(column))


def clean_name(column: str) -> Column:
    """A name as people mean it: form NFKC, no blanks around it, A-Z in lower case."""
    return F.translate(F.btrim(compatible(column), F.lit(BLANKS)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
