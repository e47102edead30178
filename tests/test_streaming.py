"""The streaming density table: upserts across batches and restart from its checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import rows_of
from trawlspark.plans import jobs
from trawlspark.plans.survey import Survey
from trawlspark.sources.tables import SurveyTables
from trawlspark.streaming.catch_density import density_batch_writer, read_density, start_catch_density_stream


def _rows(df, cols):
    return rows_of([r.asDict() for r in df.collect()], cols, 9)


def test_stream_restart_equals_batch_table(spark, odd_store, tmp_path):
    tables = SurveyTables.from_folder(spark, odd_store)
    source, out, ckpt = (str(tmp_path / p) for p in ("source", "out", "checkpoint"))
    catches = tables.catchsample
    # Parts of one tow land in different arrivals, so later batches must
    # change rows that earlier batches wrote.
    arrival = F.pmod(F.xxhash64("source_file", "row_order", "catchsampleid"), F.lit(4))
    for part in (0, 1):
        catches.where(arrival == part).write.mode("append").parquet(source)
    start_catch_density_stream(spark, tables, source, out, ckpt, files_per_batch=1).awaitTermination()
    first = read_density(spark, out)
    assert first.count() > 0

    for part in (2, 3):
        catches.where(arrival == part).write.mode("append").parquet(source)
    start_catch_density_stream(spark, tables, source, out, ckpt, files_per_batch=2).awaitTermination()

    want = Survey(tables).density.select(*jobs.DENSITY_COLUMNS)
    cols = want.columns
    assert _rows(read_density(spark, out), cols) == _rows(want, cols)


def test_rows_of_one_file_are_written_by_several_tasks(spark, store, tmp_path):
    """They are sorted by year to be written, which one task couldn't do for a large file."""
    tables, merging = SurveyTables.from_folder(spark, store), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # these few rows would be merged again
    try:
        density_batch_writer(tables, str(tmp_path))(tables.catchsample.coalesce(1), 0)
    finally:
        spark.conf.set(merging, "true")
    files = list(tmp_path.glob("_arrivals/survey_year=*/_batch=0/*.parquet"))
    assert len({f.name.split("-")[1] for f in files}) > 1
    assert spark.read.parquet(str(tmp_path / "_arrivals")).count() == tables.catchsample.count()
