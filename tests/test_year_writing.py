"""Tables written by year: tasks don't hold their rows to sort them."""

from pyspark.sql import functions as F

from trawlspark.sources import writers


def _last_plan(spark) -> str:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    return runs.last().physicalPlanDescription()


def test_years_are_written_without_a_sort(spark, tmp_path):
    rows = spark.range(1000).select((2000 + F.col("id") % 7).cast("int").alias("survey_year"), "id")
    writers.write_by_year(rows, str(tmp_path))
    plan = _last_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    stored = spark.read.parquet(str(tmp_path)).select("survey_year", "id")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))


def test_overlapping_writes_restore_the_setting(spark):
    before = spark.conf.get(writers.OPEN_FILES_SETTING, None)
    with writers.open_years(spark):
        with writers.open_years(spark):
            pass
        assert spark.conf.get(writers.OPEN_FILES_SETTING) == str(writers.OPEN_YEARS)
    assert spark.conf.get(writers.OPEN_FILES_SETTING, None) == before
