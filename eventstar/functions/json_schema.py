"""Stated schemas of the export's JSON cells and helpers to describe struct types."""

from __future__ import annotations

from pyspark.sql import types as T

# Payload fields that held only nulls in the original export sample; cleaning drops them.
EMPTY_PAYLOAD_FIELDS = [
    "appName",
    "deviceEventClassId",
    "deviceProduct",
    "deviceVendor",
    "deviceVersion",
    "extension",
    "messageId",
    "name",
    "processId",
    "receivedDate",
    "severity",
    "structuredData",
    "tag",
    "version",
]

HOST_KEY_TYPE = T.StructType([T.StructField("host", T.StringType())])

METADATA_SCHEMA = T.StructType(
    [
        T.StructField("CreateTime", T.LongType()),
        T.StructField("key", HOST_KEY_TYPE),
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("facility", T.LongType()),
        T.StructField("level", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("rawMessage", T.StringType()),
        T.StructField("remoteAddress", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in EMPTY_PAYLOAD_FIELDS]
)

# Schema of the two cells of a log export row, by cell name.
EXPORT_CELL_SCHEMAS = {"metadata": METADATA_SCHEMA, "payload": PAYLOAD_SCHEMA}


def leaf_fields(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Dotted paths and types of the non-struct fields of ``schema``, in schema order."""
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            out.extend(leaf_fields(field.dataType, path + "."))
        else:
            out.append((path, field.dataType))
    return out


def type_name(data_type: T.DataType) -> str:
    """Spark SQL type name in lower case (``bigint``, ``string``, ``array<bigint>``)."""
    return data_type.simpleString().lower()
