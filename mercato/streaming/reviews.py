"""Structured Streaming jobs over review files.

Both jobs read Parquet files as they land, process them in micro-batches with
``foreachBatch`` and keep progress in a checkpoint, so a stopped query
restarts where it left off. Their tables are stored in key buckets
(:class:`~mercato.sources.keyed.KeyedTable`), and a micro-batch's number is its
version there, so one that is run again changes nothing.

* Upsert: each micro-batch adds its newest version per review. "Newest" is a
  total order, so arrival order and re-delivered files do not change the result.
  Writes cost O(batch), and buckets with many files are merged on the way.
* History: each micro-batch is applied to the type-2 history of the buckets it
  touches. All other buckets keep their files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.plans.history import REVIEW_KEY, review_history
from mercato.sources.keyed import KeyedTable
from mercato.sources.raw import SCHEMAS

REVIEWS = SCHEMAS["order_reviews"]
VALIDITY = [T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
            T.StructField("is_current", T.BooleanType())]
HISTORY = T.StructType([REVIEWS[c] for c in (*REVIEW_KEY, "review_score", "review_comment_title", "review_comment_message",
                                             "review_creation_date", "review_answer_timestamp")] + VALIDITY)


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source).select(*schema.fieldNames())


def process_available(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand all input that is there to ``write`` in micro-batches, then stop (restartable)."""
    def write_once_read(batch: DataFrame, number: int) -> None:
        batch.persist()
        write(batch, number)
        batch.unpersist()

    (stream.writeStream.foreachBatch(write_once_read).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start().awaitTermination())


def newest_reviews(spark: SparkSession, folder: str, buckets: int = 64) -> KeyedTable:
    """The stored table of review versions; ``current_rows`` gives the newest of each review."""
    return KeyedTable(spark, folder, REVIEWS, REVIEW_KEY, buckets)


def run_reviews_upsert(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                       files_per_trigger: int | None = None) -> None:
    """Keep the newest version of every landed review."""
    process_available(read_stream(spark, source, REVIEWS, files_per_trigger),
                      lambda batch, number: table.add_versions(number, batch), checkpoint)


def stored_history(spark: SparkSession, folder: str, buckets: int = 64) -> KeyedTable:
    """The stored type-2 history of reviews."""
    return KeyedTable(spark, folder, HISTORY, REVIEW_KEY, buckets)


def run_reviews_history(spark: SparkSession, source: str, table: KeyedTable, checkpoint: str,
                        files_per_trigger: int | None = 1) -> None:
    """Apply landed review files to the history in arrival order.

    Files should land in load order (one folder or file per load); one file
    per trigger keeps micro-batches aligned with loads.
    """
    process_available(read_stream(spark, source, REVIEWS, files_per_trigger),
                      lambda batch, number: table.rewrite(number, batch, lambda stored, rows: review_history(rows, stored)), checkpoint)
