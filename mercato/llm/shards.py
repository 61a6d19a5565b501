"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import with_scalars
from mercato.llm.prefix import prefix_sums

# Bytes that a stored document takes beside its text.
ROW_BYTES = 16


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents in id order into ``shards`` contiguous shards of equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (place in the shard, from 0). The running byte total
    is cut at equal targets and a document belongs to the shard that holds its
    middle byte, so a shard differs from its target by one document at most.

    A NULL text has no bytes and the checksum of an empty one. NULL ids come
    first. Repeated rows are placed one by one. Other columns are ignored. With
    fewer documents than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    placed = prefix_sums(sized, ["id", "text_crc32", "size"], "size")
    total = placed.agg(F.sum("size").alias("total"))
    middle = (2 * F.col("before") + F.col("size")).cast("decimal(38,0)")
    cut = with_scalars(placed, total).withColumn(
        "shard", F.floor(middle * shards / (2 * F.col("total"))).cast("int"))
    first = cut.groupBy("shard").agg(F.min("position").alias("first"))
    # One row per shard.
    return cut.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))
