from pyspark.sql import functions as F

from mercato.operators.quality import Check, coverage, gate, run_checks, unique_key_failures

import pytest


def test_run_checks_counts_failures_and_null_passes(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (7, "b"), (None, "c")], "x int, s string")
    res = {r.check_name: (r.failed_rows, r.passed) for r in run_checks(df, [
        Check("x_range", ~F.col("x").between(1, 5)),
        Check("s_accepted", F.col("s").isNotNull() & ~F.col("s").isin("a", "b"), "warn"),
    ], "t").collect()}
    assert res == {"x_range": (1, False), "s_accepted": (1, False)}


def test_unique_treats_null_parts_as_equal(spark):
    df = spark.createDataFrame([("o", None), ("o", None), ("o", 1), ("p", 1)], "a string, b int")
    assert unique_key_failures(df, ["a", "b"]).count() == 2


def test_gate_raises_only_on_error_severity(spark):
    ok = spark.createDataFrame([("w", "warn", 3, False)], "check_name string, severity string, failed_rows long, passed boolean")
    gate(ok)
    bad = spark.createDataFrame([("e", "error", 1, False)], "check_name string, severity string, failed_rows long, passed boolean")
    with pytest.raises(AssertionError):
        gate(bad)


def test_a_check_covers_only_rows_that_meet_its_condition(spark):
    df = spark.createDataFrame([(1, 2), (3, 2), (3, None), (None, 2)], "a int, b int")
    check = Check("a_below_b", ~(F.col("a") < F.col("b")), applies=F.col("b").isNotNull())
    assert [tuple(r) for r in coverage(df, [check]).collect()] == [("a_below_b", 3, 1, False)]
    assert [r.failed_rows for r in run_checks(df, [check]).collect()] == [1]
