"""Stored report results on small made-up tables."""

from datetime import timedelta

from mercato.sources.stored_results import Report, StoredResults, input_version

TOTAL = Report("SELECT sum(id) AS total FROM {numbers}", ["numbers"])


def store(spark, tmp_path, **options):
    return StoredResults(spark, str(tmp_path / "results"), lambda name, folders: spark.read.schema("id long").parquet(*folders), **options)


def ask(results, folder, report=TOTAL, **options):
    answer = results.answer(report, {"numbers": [folder], "unrelated": []}, **options)
    return answer.rows.first()[0], answer.from_cache


def test_a_result_is_used_until_its_input_changes(spark, tmp_path):
    folder, results = str(tmp_path / "numbers"), store(spark, tmp_path)
    spark.range(4).write.parquet(folder)
    assert [ask(results, folder) for _ in range(2)] == [(6, False), (6, True)]
    spark.range(10, 11).write.mode("append").parquet(folder)
    assert [ask(results, folder) for _ in range(2)] == [(16, False), (16, True)]
    spark.range(3).write.mode("overwrite").parquet(folder)
    assert ask(results, folder) == (3, False)


def test_force_renews_and_other_sql_has_its_own_result(spark, tmp_path):
    folder, results = str(tmp_path / "numbers"), store(spark, tmp_path)
    spark.range(4).write.parquet(folder)
    assert ask(results, folder, forced=True) == (6, False)
    assert ask(results, folder, forced=True) == (6, False)
    assert ask(results, folder) == (6, True)
    assert ask(results, folder, Report("SELECT max(id) AS top FROM {numbers}", ["numbers"])) == (3, False)


def test_results_expire(spark, tmp_path):
    folder = str(tmp_path / "numbers")
    spark.range(4).write.parquet(folder)
    assert ask(store(spark, tmp_path), folder) == (6, False)
    assert ask(store(spark, tmp_path, max_age=timedelta(0)), folder) == (6, False)
    assert ask(store(spark, tmp_path), folder) == (6, True)


def test_input_is_compared_without_a_job(spark, tmp_path):
    folder, context = str(tmp_path / "numbers"), spark.sparkContext
    spark.range(4).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(folder)
    context.setJobGroup("versions", "compare input")
    try:
        before = input_version(spark, [folder])
        (tmp_path / "numbers" / "_draft").write_text("hidden")
        assert input_version(spark, [folder]) == before
        (tmp_path / "numbers" / "part=1" / "more").write_text("new")
        assert input_version(spark, [folder]) != before
        assert not context.statusTracker().getJobIdsForGroup("versions")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
