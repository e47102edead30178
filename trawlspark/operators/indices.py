"""Surveyed areas, raising of stratum means and the published indices."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark import defaults
from trawlspark.operators.groups import groups_array

_YEAR_COLUMN = re.compile(r"^area_(\d{4})$")


def coverage_by_year(stratum_area: DataFrame) -> DataFrame:
    """Unpivot the stratum x year area matrix into (stratum, survey_year, coverage)."""
    year_cols = [c for c in stratum_area.columns if _YEAR_COLUMN.match(c)]
    if not year_cols:
        return stratum_area.select(
            "stratum", F.lit(None).cast("int").alias("survey_year"),
            F.lit(None).cast("double").alias("coverage"), "full_area").where(F.lit(False))
    long = stratum_area.select("stratum", "full_area", *[F.col(c).cast("double") for c in year_cols]) \
        .unpivot(["stratum", "full_area"], year_cols, "_col", "coverage")
    return long.select(
        "stratum",
        F.regexp_extract("_col", r"(\d{4})$", 1).cast("int").alias("survey_year"),
        "coverage", "full_area")


def stratum_raised_indices(years: DataFrame, coverage: DataFrame, means: DataFrame,
                           groups: list[tuple[str, int]]) -> DataFrame:
    """Stratum mean x surveyed area for every area row, group and analysed year.

    A missing mean or a null area gives 0; strata without an area row are not
    raised.  A year with no area column stops the job with an error.
    """
    cov = years.select("survey_year").distinct().join(coverage, "survey_year", "left")
    missing = F.raise_error(F.concat(F.lit("no surveyed-area column for survey year "),
                                     F.col("survey_year").cast("string")))
    cov = cov.withColumn("stratum", F.coalesce(F.col("stratum"), missing.cast("string")))
    dense = cov.select("survey_year", "stratum", "coverage",
                       F.explode(groups_array(groups)).alias("_g")) \
        .select("survey_year", "stratum", "coverage", "_g.group", "_g.group_order")
    m = means.select("survey_year", "stratum", "group", "mean_density", "mean_biomass")
    j = dense.join(m, ["survey_year", "stratum", "group"], "left")
    return j.select(
        "survey_year", "stratum", "group", "group_order", "coverage",
        F.coalesce(F.col("mean_density") * F.col("coverage"), F.lit(0.0)).alias("raised_density"),
        F.coalesce(F.col("mean_biomass") * F.col("coverage"), F.lit(0.0)).alias("raised_biomass"))


def survey_indices(raised: DataFrame, excluded_years: DataFrame | None = None,
                   unpublished=None, factors=None,
                   divisor: float = defaults.INDEX_DIVISOR) -> DataFrame:
    """Yearly abundance (millions) and biomass (thousand tonnes) per published group.

    ``biomass_keff`` applies the capture-efficiency factor of the group, null
    for groups without one.  Years in ``excluded_years`` (failed checks) give
    no rows.
    """
    unpublished = defaults.UNPUBLISHED_GROUPS if unpublished is None else unpublished
    factors = defaults.BIOMASS_KEFF_FACTORS if factors is None else factors
    r = raised.where(~F.col("group").isin(*unpublished))
    if excluded_years is not None:
        r = r.join(excluded_years.select("survey_year").distinct(), "survey_year", "left_anti")
    g = r.groupBy("survey_year", "group").agg(
        F.min("group_order").alias("group_order"),
        (F.sum("raised_density") / F.lit(divisor)).alias("abundance"),
        (F.sum("raised_biomass") / F.lit(divisor)).alias("biomass"))
    factor_map = F.create_map(*[x for k, v in factors.items() for x in (F.lit(k), F.lit(float(v)))])
    return g.select("survey_year", "group", "group_order", "abundance", "biomass",
                    (F.col("biomass") * F.try_element_at(factor_map, F.col("group")))
                    .alias("biomass_keff"))


def index_precision(indices: DataFrame, totals: DataFrame, coverage: DataFrame,
                    divisor: float = defaults.INDEX_DIVISOR) -> DataFrame:
    """Standard error and coefficient of variation of every published index.

    The tows of a stratum are a random sample of it, so its mean has the error
    ``s / sqrt(n)``, and strata are independent (Cochran 1977, chapter 5).  A
    stratum with a single tow tells nothing of its error and adds none; such
    strata and those without a tow are counted, as the errors are too small by
    what they hide.  Variances are merged from partial ones, so no task holds a
    stratum's tows.
    """
    area = coverage.select("survey_year", "stratum", F.coalesce("coverage", F.lit(0.0)).alias("area"))
    sampled = totals.where(F.col("stratum").isNotNull()).groupBy("survey_year", "stratum", "group").agg(
        F.count(F.lit(1)).alias("n"), *(F.coalesce(F.var_samp(m), F.lit(0.0)).alias(m) for m in ("density", "biomass")))

    def error(measure: str):
        return F.sqrt(F.sum(F.col("area") * F.col("area") * F.col(measure) / F.col("n"))) / F.lit(divisor)
    errors = sampled.join(area, ["survey_year", "stratum"]).groupBy("survey_year", "group").agg(
        error("density").alias("_abundance"), error("biomass").alias("_biomass"))
    tows = sampled.groupBy("survey_year", "stratum").agg(F.max("n").alias("n"))
    surveyed = F.col("area") > 0
    strata = area.join(tows, ["survey_year", "stratum"], "left").groupBy("survey_year").agg(
        F.count_if(surveyed & (F.col("n") == 1)).alias("single_tow_strata"),
        F.count_if(surveyed & F.col("n").isNull()).alias("unsampled_strata"))
    found = indices.join(errors, ["survey_year", "group"], "left").join(strata, "survey_year", "left")
    columns = []
    for index in ("abundance", "biomass"):
        se = F.coalesce(f"_{index}", F.lit(0.0))
        columns += [index, se.alias(f"{index}_se"),
                    F.when(F.col(index) != 0, se / F.col(index)).alias(f"{index}_cv")]
    return found.select("survey_year", "group", "group_order", *columns, "single_tow_strata", "unsampled_strata")


def tow_influence(indices: DataFrame, totals: DataFrame, coverage: DataFrame,
                  divisor: float = defaults.INDEX_DIVISOR) -> DataFrame:
    """Every index as it would be without each tow of its year that has a stratum.

    Leaving a tow out changes only its own stratum's mean, so the new index
    follows from the stratum's sum and number of tows.  A stratum left without
    a tow adds nothing.
    """
    tows = totals.where(F.col("stratum").isNotNull())
    sums = tows.groupBy("survey_year", "stratum", "group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("density").alias("_density"), F.sum("biomass").alias("_biomass"))
    sums = sums.join(coverage.select("survey_year", "stratum", "coverage"), ["survey_year", "stratum"], "left")
    rows = (tows.join(sums, ["survey_year", "stratum", "group"])
            .join(indices.select("survey_year", "group", "abundance", F.col("biomass").alias("index_biomass")),
                  ["survey_year", "group"]))

    def without(index: str, measure: str):
        rest = F.when(F.col("n") > 1, (F.col(f"_{measure}") - F.col(measure)) / (F.col("n") - 1)).otherwise(F.lit(0.0))
        return F.col(index) + F.coalesce("coverage", F.lit(0.0)) * (rest - F.col(f"_{measure}") / F.col("n")) / F.lit(divisor)
    return rows.select(*defaults.TOW_KEY, "stratum", "group", "group_order", "density", "abundance",
                       without("abundance", "density").alias("abundance_without"), F.col("index_biomass").alias("biomass"),
                       without("index_biomass", "biomass").alias("biomass_without"))
