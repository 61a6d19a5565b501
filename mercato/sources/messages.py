"""Split a replication message log into one table per stream.

The log is JSON lines of three kinds: SCHEMA (declares a stream), RECORD (one
row of a stream in ``record``) and STATE (a bookmark in ``value``). Lines are
parsed in parallel; each stream's records are typed with the stream's
declared schema and written both as a Parquet table and as JSON lines.
Malformed lines are counted, not fatal.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.columns import scalars

ENVELOPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("value", T.StringType()),
])


def parse_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: type, stream, record / value as JSON text, malformed flag."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    env = F.from_json("value", ENVELOPE, {"mode": "PERMISSIVE"})
    parsed = lines.select(F.col("value").alias("_line"), env.alias("m"))
    bad = F.col("m").isNull() | F.col("m.type").isNull() | ~F.col("m.type").isin("SCHEMA", "RECORD", "STATE")
    return parsed.select(F.col("m.type").alias("type"), F.col("m.stream").alias("stream"),
                         F.col("m.record").alias("record"), F.col("m.value").alias("value"),
                         bad.alias("malformed"))


def split_messages(spark: SparkSession, path: str, schemas: dict[str, T.StructType],
                   out_dir: str, bookmark_key: str = "updated_at") -> DataFrame:
    """Write each stream's records to ``out_dir/<stream>`` (Parquet) and
    ``out_dir/<stream>.jsonl`` and report per stream: records, schemas,
    bookmark (from the STATE messages) and malformed lines."""
    msgs = parse_log(spark, path)
    for stream, schema in schemas.items():
        rec = (msgs.filter(~F.col("malformed") & (F.col("type") == "RECORD") & (F.col("stream") == stream))
                   .select(F.from_json("record", schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
                           .alias("r")).select("r.*"))
        rec.write.mode("errorifexists").parquet(os.path.join(out_dir, stream))
        spark.read.parquet(os.path.join(out_dir, stream)).write.mode("errorifexists").json(
            os.path.join(out_dir, f"{stream}.jsonl"))
    state_mark = F.get_json_object("value", f"$.{bookmark_key}")
    good = msgs.filter(~F.col("malformed"))
    per_stream = (good.groupBy("stream")
                      .agg(F.count_if(F.col("type") == "RECORD").alias("records"),
                           F.count_if(F.col("type") == "SCHEMA").alias("schemas"),
                           # STATE values only grow, so the last one is the greatest.
                           F.max(F.when(F.col("type") == "STATE",
                                        F.to_timestamp(state_mark, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))
                           .alias("bookmark")))
    malformed = msgs.agg(F.count_if("malformed").alias("malformed"))
    return (per_stream.filter(F.col("stream").isin(list(schemas)))
                      .select("*", *scalars(malformed))
                      .select("stream", "records", "schemas", "bookmark", "malformed"))
