"""Keep the per-catch density table current while catch records arrive.

Catch rows are read as a file stream; tows, missions and rule tables are read
whole.  Each micro-batch is processed in ``foreachBatch``:

1. the batch is appended to an arrivals table under its survey years and
   its own batch id (overwriting that id, so a replayed batch writes the
   same files);
2. the survey years the batch touches are recomputed from all rows arrived
   for those years, read from their folders only;
3. those years of the density table are replaced (dynamic partition
   overwrite), which upserts merged rows by tow and species: a late part of
   an already reported species changes that row instead of adding one, and
   rows of a file that stopped being current disappear.

The stream's checkpoint records committed batches, so a restarted query
resumes after the last commit; together with the idempotent writes no batch
is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawlspark.defaults import CATCH_KEY
from trawlspark.plans import jobs
from trawlspark.plans.survey import Survey
from trawlspark.sources.tables import SURVEY_LEVELS, SurveyTables
from trawlspark.sources.writers import write_by_year


def density_batch_writer(tables: SurveyTables, out: str):
    """The ``foreachBatch`` function that upserts density rows of the touched years."""
    arrivals = os.path.join(out, "_arrivals")
    density = os.path.join(out, "density")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Rows are sorted by year to be written, so a large file must not stay in one task.
        (batch.withColumn("_batch", F.lit(batch_id)).hint("rebalance", *CATCH_KEY)
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("survey_year", "_batch").parquet(arrivals))
        years = [r["survey_year"] for r in batch.select("survey_year").distinct().collect()]
        if not years:
            return
        arrived = spark.read.parquet(arrivals).where(F.col("survey_year").isin(years)).drop("_batch")
        scoped = tables.with_tables(catchsample=arrived, **{
            lvl: tables.table(lvl) for lvl in SURVEY_LEVELS if lvl != "catchsample"})
        scoped = scoped.with_tables(**{
            lvl: scoped.table(lvl).where(F.col("survey_year").isin(years)) for lvl in SURVEY_LEVELS})
        s = Survey(scoped)
        write_by_year(s.density.select(*jobs.DENSITY_COLUMNS), density)

    return write_batch


def start_catch_density_stream(spark: SparkSession, tables: SurveyTables, source: str, out: str,
                               checkpoint: str, files_per_batch: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start the stream over catch files arriving in ``source``; results go to ``out/density``."""
    schema = tables.catchsample.schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(density_batch_writer(tables, out)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_density(spark: SparkSession, out: str) -> DataFrame:
    """The current density table kept by the stream."""
    return spark.read.parquet(os.path.join(out, "density")).select(*jobs.DENSITY_COLUMNS)
