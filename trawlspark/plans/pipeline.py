"""Whole-survey runs that write their reports.

* ``process_year``: every report of one survey year; stops before writing if
  the year has unnamed species or a failed merge check.
* ``process_all_years``: the same for every manifest year in one plan; a
  failing year is reported and written nowhere, the others go on.
* ``refresh_year_reports``: recompute only years whose current files changed
  since the last run, recorded in a ledger written after the reports.
* ``export_levels``: the four survey levels before and after filtering.

All writes replace only the years being written (dynamic partition
overwrite), so reruns are idempotent and other years are untouched.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawlspark.defaults import TOW_KEY
from trawlspark.operators import groups as G
from trawlspark.operators import lengths as L
from trawlspark.operators import quality as Q
from trawlspark.operators import wide as W
from trawlspark.operators.dimensions import checked_broadcast, checked_rows
from trawlspark.plans import jobs
from trawlspark.plans.survey import Survey
from trawlspark.sources.tables import SurveyTables
from trawlspark.sources.writers import (counts_by_year, empty_years, read_table, replace_years, write_seen_years,
                                        written_years)

LEVEL_DROP = ["missiontype", "source_file", "row_order"]
INDEX_COLUMNS = ["survey_year", "group", "group_order", "abundance", "biomass", "biomass_keff"]
LEVELS = ["mission", "fishstation", "catchsample", "individual"]
# Reports written at the same time.
WRITERS = 4
# The wide tow tables: which array of a tow row becomes columns, and with which measure.
WIDE_TABLES = {"density_by_species": ("species", "density"), "biomass_by_species": ("species", "biomass"),
               "density_by_group": ("groups", "density"), "biomass_by_group": ("groups", "biomass")}


def _reports(s: Survey) -> dict[str, DataFrame]:
    """The per-year report tables of a survey, by name."""
    return {
        "tow_catch_density": s.density.select(*jobs.DENSITY_COLUMNS),
        "depth_layer_rejects": s.depth_rejects.select(
            *TOW_KEY, "aphia", "layers", F.col("reject_reason").alias("reason")),
        "missing_density": Q.missing_density(s.density),
        "species_density_matrix": G.species_density_matrix(s.density),
        "tow_group_totals": s.tow_group_totals,
        "stratum_group_means": s.stratum_means,
        "survey_indices": s.indices,
        "index_precision": s.precision,
        "stratum_length_stats": L.length_stats(s.length_counts, ["survey_year", "stratum", "aphia", "scientificname"]),
        "survey_length_stats": L.length_stats(s.length_counts, ["survey_year", "aphia", "scientificname"]),
        "length_class_summary": s.length_summary,
        "corrected_tow_density": s.corrected_density,
        "length_frequency": s.length_frequency,
        "length_class_matrix": L.length_class_matrix(s.tow_lengths, s.length_class_order),
        "length_frequency_table": L.transpose_frequency(s.length_frequency),
        "kriged_density_grid": jobs.kriged_density_grid(s.spark, s),
        "tow_map_layer": s.tows.select(*TOW_KEY, "platformname", "lat", "lon", "x", "y", "stratum"),
        "density_map_layer": s.density_map,
        "length_map_layer": s.length_map,
        **{f"raw_unfiltered/{level}": df.drop(*LEVEL_DROP) for level, df in s.raw_levels.items()},
        **{f"raw_filtered/{level}": df.drop(*LEVEL_DROP) for level, df in s.filtered_levels.items()},
    }


def _write_reports(reports: dict[str, DataFrame], out: str, years: list[int] | None) -> None:
    """Write every report, several at a time: most are small jobs that leave executors idle."""
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(lambda report: replace_years(report[1], os.path.join(out, report[0]), years), reports.items()))


def write_wide_tows(s: Survey, out: str, years: list[int] | None = None, skipped: DataFrame | None = None) -> None:
    """Write densities and biomasses by species and by group, each with a column per species or group.

    The columns of a year are its own species, so each year is written by
    itself, under ``survey_year=<year>`` of each table.  ``years`` are the years
    that may not keep earlier rows, by default all; those in ``skipped`` aren't
    written.
    """
    rows = s.wide_tows
    if skipped is not None:
        rows = rows.join(skipped, "survey_year", "left_anti")
    names = checked_rows(rows.groupBy("survey_year").agg(
        F.first("species.scientificname").alias("species"), F.first("groups.group").alias("groups")), "survey years")

    def write(task) -> None:
        (table, (array, measure)), year = task
        wide = W.value_columns(rows.where(F.col("survey_year") == year["survey_year"]), array, year[array], measure)
        wide.drop("survey_year").write.mode("overwrite").parquet(f"{out}/{table}/survey_year={year['survey_year']}")

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, [(table, year) for table in WIDE_TABLES.items() for year in names]))
    for table in WIDE_TABLES:
        old = written_years(s.spark, f"{out}/{table}") - {year["survey_year"] for year in names}
        empty_years(s.spark, f"{out}/{table}", old if years is None else old & set(years))


def _check_year(s: Survey) -> None:
    if s.unresolved.limit(1).count() > 0:
        raise Q.SurveyCheckFailed(f"survey year {s.year}: catch rows without any name")
    if s.reconciliation.where(~F.col("ok")).limit(1).count() > 0:
        raise Q.SurveyCheckFailed(f"survey year {s.year}: merged catch count does not reconcile")
    if s.coverage.where(F.col("survey_year") == s.year).limit(1).count() == 0:
        raise Q.SurveyCheckFailed(f"survey year {s.year}: no surveyed areas")


def latest_year(spark: SparkSession, store: str) -> int:
    """The most recent survey year present in the store's missions."""
    row = SurveyTables.from_folder(spark, store).mission.agg(F.max("survey_year").alias("y")).first()
    if row is None or row["y"] is None:
        raise ValueError("the store holds no missions")
    return int(row["y"])


def process_year(spark: SparkSession, store: str, year: int, out: str) -> DataFrame:
    """Every report of one survey year, written under ``out``; returns its indices.

    The checks come first: a year that fails one is written nowhere.
    """
    s = Survey(SurveyTables.from_folder(spark, store), year=year)
    _check_year(s)
    _write_reports(_reports(s), out, [year])
    write_wide_tows(s, out, [year])
    return spark.read.parquet(os.path.join(out, "survey_indices")) \
        .where(F.col("survey_year") == year).select(*INDEX_COLUMNS)


def _all_years(s: Survey, out: str, asked: list[int] | None = None) -> None:
    """Write every report of all years that pass the checks.

    ``asked`` are the years to bring up to date, all years by default.  Rows
    that a report still holds of such a year from an earlier run, though the
    year now fails or has none, are replaced by nothing.
    """
    # Failing years are at most one row per year: checked and broadcast, so
    # removing them from a report never gathers a year into one task.
    bad = s.failing_years.checkpoint(eager=True) if s.staged else s.failing_years
    bad = checked_broadcast(bad.select("survey_year").distinct())
    reports = {name: df.join(bad, "survey_year", "left_anti") for name, df in _reports(s).items()}
    reports |= {"unresolved_names": s.unresolved, "merge_reconciliation": s.reconciliation}
    _write_reports(reports, out, asked)
    write_wide_tows(s, out, asked, bad)


def process_all_years(spark: SparkSession, store: str, out: str) -> DataFrame:
    """All manifest years in one job; returns the index series of years that pass."""
    tables = SurveyTables.from_folder(spark, store)
    s = Survey(tables, cruises=tables.cruise_manifest)
    _all_years(s, out)
    return spark.read.parquet(os.path.join(out, "survey_indices")).select(*INDEX_COLUMNS)


def refresh_year_reports(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Recompute the years whose current files changed since the last run.

    The ledger of processed files is written only after the reports, so a run
    that stops half-way is simply redone by the next one.
    """
    tables = SurveyTables.from_folder(spark, store)
    full = Survey(tables)
    current = full.chosen_files.select("survey_year", F.col("chosen_file").alias("source_file"))
    ledger_path = os.path.join(out, "_processed_files")
    ledger = read_table(spark, ledger_path)
    if ledger is None:
        # Nothing tells which files the stored reports hold, so their years are redone too.
        stored = read_table(spark, os.path.join(out, "tow_catch_density"))
        affected = current.select("survey_year")
        if stored is not None:
            affected = affected.unionByName(stored.select("survey_year"))
        affected = affected.distinct()
    else:
        new = current.join(ledger, ["survey_year", "source_file"], "left_anti")
        gone = ledger.join(current, ["survey_year", "source_file"], "left_anti")
        affected = new.select("survey_year").unionByName(gone.select("survey_year")).distinct()
    years = [r["survey_year"] for r in affected.collect()]
    if years:
        restricted = tables.with_tables(**{
            lvl: tables.table(lvl).where(F.col("survey_year").isin(years)) for lvl in LEVELS})
        _all_years(Survey(restricted), out, years)
    current.write.mode("overwrite").parquet(ledger_path)
    stored = read_table(spark, os.path.join(out, "survey_indices"))
    if stored is None:
        return full.indices.where(F.lit(False))
    return stored.select(*INDEX_COLUMNS)


def export_levels(s: Survey, out: str, filtered: bool) -> DataFrame:
    """Write the four survey levels; returns rows written per year and level.

    Unfiltered: current rows as read, catch names looked up from the stored
    code.  Filtered: after code corrections and the tow and catch filters,
    children following their parents; missions are all kept.
    """
    levels = s.filtered_levels if filtered else s.raw_levels
    counts = None
    for name, df in levels.items():
        years = write_seen_years(df.drop(*LEVEL_DROP), os.path.join(out, name))
        written = s.spark.read.parquet(os.path.join(out, name)).where(F.col("survey_year").isin(years))
        c = counts_by_year(written, name)
        counts = c if counts is None else counts.unionByName(c)
    return counts



def write_download_status(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Write the download status of every manifest cruise by year; returns the stored table.

    A cruise the catalogue does not list, or whose file is not stored, has
    status false; the other cruises are written all the same.
    """
    plan = jobs.snapshot_download_plan(spark, store)
    replace_years(plan, out)
    return spark.read.parquet(out).select(*plan.columns)


TAXON_CACHE_COLUMNS = ["aphiaid", "scientificname", "origin", "added_at"]


def append_taxon_cache(spark: SparkSession, store: str, cache_path: str) -> DataFrame:
    """Append to the stored taxon cache what the store's catches need; returns the cache.

    The cache at ``cache_path`` receives the store's own cache rows it lacks
    and the registry rows of codes seen in current catches that neither
    holds.  Rows are only appended, and only rows whose code the cache lacks,
    so a rerun, also after a stop, appends nothing twice.
    """
    taxon = SurveyTables.from_folder(spark, store).taxon.select(*TAXON_CACHE_COLUMNS)
    stored = read_table(spark, cache_path)
    known = taxon.where(F.col("origin") == "cache").select("aphiaid")
    if stored is not None:
        known = known.unionByName(stored.select("aphiaid"))
    seen = jobs.distinct_taxa(spark, store).select(F.col("aphia").alias("aphiaid")).distinct()
    new_codes = seen.join(known, "aphiaid", "left_anti")
    added = taxon.where(F.col("origin") == "cache").unionByName(
        taxon.where(F.col("origin") == "registry").join(new_codes, "aphiaid", "left_semi"))
    if stored is not None:
        added = added.join(stored.select("aphiaid"), "aphiaid", "left_anti")
    added.write.mode("append").parquet(cache_path)
    return spark.read.parquet(cache_path).select("aphiaid", "scientificname", "origin")


# -- entry points taking (spark, store) -----------------------------------------------------
def _out(spark: SparkSession, store: str, name: str) -> str:
    """Output folder of one job over one store, so stores never share written tables."""
    import hashlib

    from trawlspark.session import output_dir
    where = store if "://" in store else os.path.abspath(store)
    return output_dir(spark, f"{name}-{hashlib.sha1(where.encode()).hexdigest()[:12]}")


def written_density(spark: SparkSession, store: str) -> DataFrame:
    """Write and return the density of every merged catch row, by year."""
    return _written(jobs.tow_catch_density(spark, store), _out(spark, store, "tow_catch_density"))


def wide_tow_reports(spark: SparkSession, store: str) -> DataFrame:
    """Write the wide tow tables of every year; returns the rows that they are made of."""
    s = jobs._survey(spark, store)
    write_wide_tows(s, _out(spark, store, "wide_tow_reports"))
    return s.wide_tows


def written_indices(spark: SparkSession, store: str) -> DataFrame:
    """Write and return the yearly indices, each year replacing its earlier ones."""
    return _written(jobs.survey_indices(spark, store), _out(spark, store, "survey_indices"))


def _written(df: DataFrame, path: str) -> DataFrame:
    replace_years(df, path)
    return df


def process_latest_year(spark: SparkSession, store: str) -> DataFrame:
    """Run the yearly method for the most recent survey year of the store."""
    return process_year(spark, store, latest_year(spark, store), _out(spark, store, "process_year"))


def process_manifest_years(spark: SparkSession, store: str) -> DataFrame:
    """Run every manifest year in one job and return the index series."""
    return process_all_years(spark, store, _out(spark, store, "process_all_years"))


def refresh_reports(spark: SparkSession, store: str) -> DataFrame:
    """Bring the stored yearly reports up to date with the store's current files."""
    return refresh_year_reports(spark, store, _out(spark, store, "year_reports"))


def export_unfiltered(spark: SparkSession, store: str) -> DataFrame:
    """Write the four levels as read; rows written per year and level."""
    s = Survey.from_folder(spark, store)
    return export_levels(s, _out(spark, store, "raw_unfiltered"), filtered=False)


def export_filtered(spark: SparkSession, store: str) -> DataFrame:
    """Write the four levels after corrections and filters; rows written per year and level."""
    s = Survey.from_folder(spark, store)
    return export_levels(s, _out(spark, store, "raw_filtered"), filtered=True)


def download_status(spark: SparkSession, store: str) -> DataFrame:
    """Write and return the download status of the store's manifest cruises."""
    return write_download_status(spark, store, _out(spark, store, "download_status"))


def refresh_taxon_cache(spark: SparkSession, store: str) -> DataFrame:
    """Bring the stored taxon cache up to date with the store's catches."""
    return append_taxon_cache(spark, store, _out(spark, store, "taxon_cache"))
