"""Spark schemas from Avro schema files (``.avsc`` JSON).

Only the schema is needed to write Parquet, so the JSON is mapped onto a
``StructType`` directly; no Avro library or format is involved.
"""

from __future__ import annotations

import json

from pyspark.sql.types import (
    BinaryType, BooleanType, DataType, DoubleType, FloatType, IntegerType, LongType,
    MapType, ArrayType, StringType, StructField, StructType,
)

# Avro primitive type names and the Spark types they map to.
_PRIMITIVES = {
    "string": StringType(), "int": IntegerType(), "long": LongType(), "float": FloatType(),
    "double": DoubleType(), "boolean": BooleanType(), "bytes": BinaryType(),
}


def _convert(t) -> tuple[DataType, bool]:
    """(Spark type, nullable) of an Avro type; a union with null is nullable."""
    if isinstance(t, str):
        return _PRIMITIVES[t], False
    if isinstance(t, list):
        rest = [x for x in t if x != "null"]
        if len(rest) != 1:
            raise ValueError(f"unsupported union {t}")
        return _convert(rest[0])[0], len(rest) != len(t)
    kind = t["type"]
    if kind == "map":
        # map values are kept nullable: rows are checked on their fields, and
        # a null inside a map passes through unchanged
        vt, _ = _convert(t["values"])
        return MapType(StringType(), vt, True), False
    if kind == "array":
        et, enull = _convert(t["items"])
        return ArrayType(et, enull), False
    if kind == "record":
        return record_schema(t), False
    if kind in _PRIMITIVES:
        return _PRIMITIVES[kind], False
    raise ValueError(f"unsupported Avro type {kind}")


def record_schema(record: dict) -> StructType:
    fields = []
    for f in record["fields"]:
        dt, nullable = _convert(f["type"])
        fields.append(StructField(f["name"], dt, nullable))
    return StructType(fields)


def schema_from_avsc(text: str) -> StructType:
    """The ``StructType`` of an Avro record schema given as JSON text."""
    return record_schema(json.loads(text))


def read_avsc(spark, path: str) -> StructType:
    """Read an ``.avsc`` file (any Hadoop path) and return its schema."""
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return schema_from_avsc(text)
