"""Jobs that keep tables on disk: the taxon cache and the download status."""

from __future__ import annotations

import os

import pytest
from frames import rows_of
from pyspark.sql import functions as F

from trawlspark.operators.quality import SurveyCheckFailed
from trawlspark.plans import jobs, pipeline
from trawlspark.sources.tables import ALL_TABLES, SurveyTables
from trawlspark.sources.writers import write_seen_years


def _rows(df):
    return rows_of([r.asDict() for r in df.collect()], sorted(df.columns), 9)


def test_taxon_cache_appends_once(spark, store, tmp_path):
    cache = str(tmp_path / "taxon_cache")
    first = pipeline.append_taxon_cache(spark, store, cache)
    want = jobs.taxa_refresh(spark, store)
    assert _rows(first) == _rows(want)
    stored_rows = spark.read.parquet(cache).count()
    again = pipeline.append_taxon_cache(spark, store, cache)
    assert _rows(again) == _rows(want)
    assert spark.read.parquet(cache).count() == stored_rows
    assert again.count() == again.select("aphiaid").distinct().count()


def test_download_status_is_written(spark, store, tmp_path):
    out = str(tmp_path / "download_status")
    written = pipeline.write_download_status(spark, store, out)
    assert _rows(written) == _rows(jobs.snapshot_download_plan(spark, store))
    assert any(name.startswith("survey_year=") for name in os.listdir(out))


def test_years_are_noted_in_the_pass_that_writes_them(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    rows = spark.createDataFrame([(2019, 1), (2019, 2), (2021, 3), (None, 4)], "survey_year int, n int")
    assert write_seen_years(rows.mapInArrow(count, rows.schema), str(tmp_path / "level")) == [2019, 2021]
    assert read.value == 4


def test_output_folders_are_per_store(spark, store, odd_store):
    assert pipeline._out(spark, store, "process_year") != pipeline._out(spark, odd_store, "process_year")
    assert pipeline._out(spark, store, "process_year") == pipeline._out(spark, store, "process_year")


def _unnamed(spark, store, folder, year):
    """A copy of a store in which one kept catch of ``year`` lost its name and code."""
    tables = SurveyTables.from_folder(spark, store)
    for name in ALL_TABLES:
        df = tables.table(name)
        if name == "catchsample":
            first = df.where(F.col("survey_year") == year).agg(F.min("row_order")).first()[0]
            hit = (F.col("survey_year") == year) & (F.col("row_order") == first)
            gone = {c: F.when(~hit, F.col(c)) for c in ("aphia", "scientificname", "commonname", "catchcategory")}
            df = df.withColumns(gone)
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _years(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("survey_year").distinct().collect()}


def test_failing_year_is_written_nowhere_and_leaves_no_old_rows(spark, store, tmp_path):
    good = {r.survey_year for r in jobs.survey_indices(spark, store).collect()}
    year, out = max(good), str(tmp_path / "reports")
    broken = _unnamed(spark, store, tmp_path / "store", year)
    with pytest.raises(SurveyCheckFailed):
        pipeline.process_year(spark, broken, year, out)
    assert not os.path.exists(out)

    one = pipeline.process_year(spark, store, year, out)
    want = jobs.survey_indices(spark, store).where(F.col("survey_year") == year)
    assert _rows(one) == _rows(want)
    assert set(os.listdir(out)) >= {"raw_unfiltered", "raw_filtered", "length_map_layer", "density_map_layer"}

    pipeline.process_all_years(spark, store, out)
    before = _years(spark, f"{out}/survey_indices")
    assert year in before
    after = pipeline.process_all_years(spark, broken, out)
    assert {r.survey_year for r in after.collect()} == before - {year}
    assert _years(spark, f"{out}/length_class_summary") == before - {year}


def test_absent_length_classes_are_zero(spark, store):
    wide = jobs.length_class_matrix(spark, store)
    counts = wide.where("measure = 'n'")
    classes = wide.columns[wide.columns.index("measure") + 1:]
    total = counts.select(sum(F.col(f"`{c}`") for c in classes).alias("n")).agg(F.sum("n")).first()[0]
    assert total == jobs.length_class_summary(spark, store).agg(F.sum("n")).first()[0]
    assert counts.where(" or ".join(f"`{c}` is null" for c in classes)).count() == 0
