"""Where species groups live, how they spread and how they move between surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawlspark.defaults import TOW_KEY


def distribution_shift(indices: DataFrame, totals: DataFrame, tows: DataFrame, coverage: DataFrame) -> DataFrame:
    """Centre and spread of every published group and year, and the way from its last known centre.

    A tow stands for its share of the stratum's area and counts by the fish
    found there, so a densely sampled corner doesn't pull the centre.  Tows are
    only summed, those without such fish left out as they weigh nothing; one row
    per year and group is compared with earlier years.
    """
    places = tows.where(F.col("stratum").isNotNull()).groupBy(*TOW_KEY, "stratum").agg(
        F.min(F.struct("x", "y")).alias("at"))
    counts = totals.where(F.col("stratum").isNotNull()).groupBy("survey_year", "stratum", "group").agg(
        F.count(F.lit(1)).alias("n"))
    share = counts.join(coverage.select("survey_year", "stratum", "coverage"), ["survey_year", "stratum"]).select(
        "survey_year", "stratum", "group", (F.coalesce("coverage", F.lit(0.0)) / F.col("n")).alias("share"))
    caught = totals.where("density <> 0").join(places, TOW_KEY + ["stratum"])
    weighed = caught.join(share, ["survey_year", "stratum", "group"]).select(
        "survey_year", "group", (F.col("density") * F.col("share")).alias("w"), "at.x", "at.y")
    centres = weighed.groupBy("survey_year", "group").agg(
        F.sum("w").alias("w"), *(F.sum(F.col("w") * F.col(c)).alias(c) for c in ("x", "y"))).where("w <> 0").select(
        "survey_year", "group", *((F.col(c) / F.col("w")).alias(f"centre_{c}") for c in ("x", "y")))
    away = (F.col("x") - F.col("centre_x")) ** 2 + (F.col("y") - F.col("centre_y")) ** 2
    centres = weighed.join(centres, ["survey_year", "group"]).groupBy("survey_year", "group", "centre_x", "centre_y").agg(
        F.sqrt(F.sum(F.col("w") * away) / F.sum("w")).alias("spread"))
    earlier = Window.partitionBy("group").orderBy("survey_year")
    before = F.lag(F.struct("survey_year", "centre_x", "centre_y")).over(earlier)
    moved = indices.select("survey_year", "group", "group_order").join(centres, ["survey_year", "group"], "left")
    known = moved.where(F.col("centre_x").isNotNull()).select("survey_year", "group", before.alias("before"))
    return moved.join(known, ["survey_year", "group"], "left").select(
        "survey_year", "group", "group_order", "centre_x", "centre_y", "spread",
        F.col("before.survey_year").alias("previous_year"),
        F.hypot(F.col("centre_x") - F.col("before.centre_x"), F.col("centre_y") - F.col("before.centre_y")).alias("shift"))
