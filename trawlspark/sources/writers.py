"""Writing report tables partitioned by survey year.

Reports are replaced one year at a time: with dynamic partition overwrite,
writing a frame that holds some years replaces exactly those years' folders
and leaves every other year as it was.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# Years of which a task keeps a file open; rows of further years are sorted first.
OPEN_YEARS = 40
# Bytes that an open file gathers before it writes them, so that many open files fit in memory.
ROW_GROUP_BYTES = 16 * 1024 * 1024
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_lock = threading.Lock()
# Per session: how many writes are going on, and the setting to return to after the last.
_writing: dict[SparkSession, tuple[int, str | None]] = {}


@contextmanager
def open_years(spark: SparkSession) -> Iterator[None]:
    """While this lasts, tasks write rows of several years as they come.

    Otherwise each task first sorts all its rows by year, which takes memory for
    all of them.  Writes may overlap; the last one restores the setting.
    """
    with _lock:
        count, before = _writing.get(spark) or (0, spark.conf.get(OPEN_FILES_SETTING, None))
        _writing[spark] = count + 1, before
        spark.conf.set(OPEN_FILES_SETTING, str(OPEN_YEARS))
    try:
        yield
    finally:
        with _lock:
            count, before = _writing.pop(spark)
            if count > 1:
                _writing[spark] = count - 1, before
            elif before is None:
                spark.conf.unset(OPEN_FILES_SETTING)
            else:
                spark.conf.set(OPEN_FILES_SETTING, before)


def write_by_year(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the years present in ``df`` under ``path``; keep other years."""
    with open_years(df.sparkSession):
        (df.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .option("parquet.block.size", ROW_GROUP_BYTES)
           .partitionBy("survey_year")
           .format(fmt)
           .save(path))


def write_seen_years(df: DataFrame, path: str) -> list[int]:
    """Replace the years present in ``df`` under ``path``; returns them, noted while they are written."""
    seen = Observation(f"years written to {path}")
    write_by_year(df.observe(seen, F.collect_set("survey_year").alias("years")), path)
    return sorted(seen.get.get("years") or [])


def replace_years(df: DataFrame, path: str, years: Iterable[int] | None = None) -> None:
    """Write ``df`` by year, so that none of ``years`` keeps earlier rows.

    A stored year among ``years`` (by default every stored year) for which
    ``df`` has no rows ends empty.  Which years have rows is counted while they
    are written.
    """
    old = written_years(df.sparkSession, path)
    old = sorted(old if years is None else old & set(years))
    if not old:
        return write_by_year(df, path)
    seen = Observation(f"years of {path}")
    write_by_year(df.observe(seen, *(F.count_if(F.col("survey_year") == y).alias(str(y)) for y in old)), path)
    empty_years(df.sparkSession, path, [y for y in old if not seen.get.get(str(y))])


def written_years(spark: SparkSession, path: str) -> set[int]:
    """The years of which a written report holds rows."""
    stored = read_table(spark, path)
    return set() if stored is None else {r[0] for r in stored.select("survey_year").distinct().collect()}


def empty_years(spark: SparkSession, path: str, years: Iterable[int]) -> None:
    """Leave no rows of these years in a written report; years that it lacks change nothing."""
    stored = read_table(spark, path)
    if stored is None:
        return
    held = written_years(spark, path) & set(years)
    nothing = stored.drop("survey_year").where(F.lit(False))
    for year in held:
        spark.createDataFrame([], nothing.schema).write.mode("overwrite").parquet(f"{path}/survey_year={year}")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A written report, or None when it doesn't exist yet or has no files."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def counts_by_year(df: DataFrame, level: str) -> DataFrame:
    """Rows per survey year of a written table, labelled with its level."""
    return df.groupBy("survey_year").agg(F.count(F.lit(1)).alias("rows")) \
        .select("survey_year", F.lit(level).alias("level"), "rows")
