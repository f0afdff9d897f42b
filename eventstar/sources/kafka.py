"""Records in the layout of Spark's Kafka source, turned into flat log events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstar.functions.json_schema import HOST_KEY_TYPE, PAYLOAD_SCHEMA
from eventstar.operators.nested import is_json_object, with_json

# Columns of a Kafka source DataFrame (key and value are UTF-8 JSON bytes).
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]


def value_is_object(value: str = "value") -> Column:
    """True when the record value is a JSON object; False for tombstones and cut-off text."""
    return is_json_object(F.col(value).cast("string"))


def flat_feed_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One flat event per record, with the columns of an extracted export row.

    CreateTime is the broker timestamp in epoch milliseconds; host is ``key.host`` of the key
    JSON (NULL if the key is NULL or not JSON); payload fields come from the value JSON with the
    stated payload schema, NULL when the value is NULL or broken.
    """
    parsed = with_json(
        records,
        {"_key": (F.col("key").cast("string"), HOST_KEY_TYPE), "_payload": (F.col("value").cast("string"), PAYLOAD_SCHEMA)},
        keep=[*(keep or []), *(c for c in ("timestamp", "offset", "partition", "topic") if c not in (keep or []))],
    )
    return parsed.select(
        *(keep or []),
        F.unix_millis(F.col("timestamp")).alias("CreateTime"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("partition").cast("bigint").alias("partition"),
        F.col("topic"),
        "_key.host",
        *[f"_payload.{f.name}" for f in PAYLOAD_SCHEMA.fields],
    )
