"""Run-time checks: unnamed species, merge counts, missing densities, orphans, areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.defaults import CATCH_KEY, MISSION_KEY, TOW_KEY
from trawlspark.operators.catches import missing_density_reason


class SurveyCheckFailed(RuntimeError):
    """A survey year failed a check that stops its reports from being written."""


def unresolved_names(raw_named: DataFrame, named: DataFrame) -> DataFrame:
    """Catch rows without any name, as read ('raw') and after code corrections ('recoded')."""
    cols = CATCH_KEY + ["catchcategory", "aphia"]
    raw = raw_named.where(F.col("scientificname").isNull()).select(F.lit("raw").alias("stage"), *cols)
    rec = named.where(F.col("scientificname").isNull()).select(F.lit("recoded").alias("stage"), *cols)
    return raw.unionByName(rec)


def merge_reconciliation(imputed: DataFrame, split_keys: DataFrame, merged: DataFrame) -> DataFrame:
    """Per year: rows before merging, split keys, rows after, and whether they agree."""
    rows_in = imputed.groupBy("survey_year").agg(F.count(F.lit(1)).alias("rows_in"))
    splits = split_keys.groupBy("survey_year").agg(
        F.count(F.lit(1)).alias("split_keys"),
        F.sum(F.col("n_parts") - 1).alias("_extra"))
    rows_out = merged.groupBy("survey_year").agg(F.count(F.lit(1)).alias("rows_out"))
    j = rows_in.join(splits, "survey_year", "left").join(rows_out, "survey_year", "left")
    j = j.select("survey_year", "rows_in",
                 F.coalesce("split_keys", F.lit(0)).alias("split_keys"),
                 F.coalesce("rows_out", F.lit(0)).alias("rows_out"),
                 (F.col("rows_in") - F.coalesce("_extra", F.lit(0))).alias("expected_out"))
    return j.withColumn("ok", F.col("rows_out") == F.col("expected_out"))


def reconciled(checks: DataFrame) -> DataFrame:
    """``checks`` as they are, unless a year isn't ok."""
    failed = [r.survey_year for r in checks.where(~F.col("ok")).orderBy("survey_year").limit(20).collect()]
    if failed:
        raise SurveyCheckFailed(f"merged catch counts do not reconcile in {failed}")
    return checks


def missing_density(density: DataFrame) -> DataFrame:
    """Density rows whose density could not be computed, with the first reason that applies."""
    return density.where(F.col("density").isNull()).select(
        *TOW_KEY, "catchsampleid", "aphia", "scientificname", "catchcount", "distance", "layers",
        missing_density_reason().alias("reason"))


def orphan_records(mission: DataFrame, fishstation: DataFrame, catchsample: DataFrame,
                   individual: DataFrame) -> DataFrame:
    """Current rows whose parent record is missing, counted per missing parent key."""
    def orphans(child, parent, key, level, null_cols):
        o = child.join(parent.select(*key).distinct(), key, "left_anti")
        g = o.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
        return g.select(F.lit(level).alias("level"), *key,
                        *[F.lit(None).cast(t).alias(c) for c, t in null_cols], "n_rows")

    out_cols = ["level"] + CATCH_KEY + ["n_rows"]
    fs = orphans(fishstation, mission, MISSION_KEY, "fishstation",
                 [("serialnumber", "bigint"), ("catchsampleid", "int")])
    cs = orphans(catchsample, fishstation, TOW_KEY, "catchsample", [("catchsampleid", "int")])
    ind = orphans(individual, catchsample, CATCH_KEY, "individual", [])
    return fs.select(*out_cols).unionByName(cs.select(*out_cols)).unionByName(ind.select(*out_cols))


def coverage_gaps(coverage: DataFrame, stratum_area: DataFrame, stratum_vertex: DataFrame) -> DataFrame:
    """Strata not surveyed in a year, missing area cells and names without a partner."""
    not_surveyed = coverage.where(F.col("coverage") == 0) \
        .select("stratum", "survey_year", F.lit("not surveyed").alias("issue"))
    no_value = coverage.where(F.col("coverage").isNull()) \
        .select("stratum", "survey_year", F.lit("no value").alias("issue"))
    area_names = stratum_area.select("stratum").distinct()
    poly_names = stratum_vertex.select("stratum").distinct()
    no_polygon = area_names.join(poly_names, "stratum", "left_anti").select(
        "stratum", F.lit(None).cast("int").alias("survey_year"), F.lit("no polygon").alias("issue"))
    no_area = poly_names.join(area_names, "stratum", "left_anti").select(
        "stratum", F.lit(None).cast("int").alias("survey_year"), F.lit("no area").alias("issue"))
    return not_surveyed.unionByName(no_value).unionByName(no_polygon).unionByName(no_area)


def failing_years(unresolved: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Years that must not be published: unnamed species or a failed merge check."""
    a = unresolved.select("survey_year").distinct()
    b = reconciliation.where(~F.col("ok")).select("survey_year")
    return a.unionByName(b).distinct()

