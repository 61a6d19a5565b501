"""Ranks, running sums and category levels on inputs larger than one sample or limit."""

from pyspark.sql import functions as F

from mercato.functions.columns import md5_key

ROWS = 1_000_000


def shuffled(spark, tmp_path):
    """Distinct values 1..ROWS in hash order over several files, with other columns."""
    spark.range(1, ROWS + 1).select(F.col("id").alias("value"), (F.col("id") % 1000).alias("team"), F.md5(
        F.col("id").cast("string")).alias("other")).repartition(12, F.xxhash64("id")).write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def test_key_of_a_missing_part_is_null(spark):
    row = spark.sql("select 'a' a, cast(null as int) b, 1 c").select(md5_key("a", "b"), md5_key("a", "c")).first()
    assert row[0] is None and row[1] == spark.sql("select md5('a-1')").first()[0]
