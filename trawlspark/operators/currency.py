"""Choosing the current cruise file when a cruise was read from several snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.defaults import MISSION_KEY


def current_survey_files(mission: DataFrame) -> DataFrame:
    """One row per mission key with the file all survey jobs read.

    File names of one cruise differ only in the snapshot time, so the greatest
    name in plain string order is the newest snapshot.  The aggregation is
    over the mission table only (one row per cruise file).
    """
    g = mission.groupBy(*MISSION_KEY).agg(
        F.countDistinct("source_file").alias("n_files"),
        F.max("source_file").alias("chosen_file"),
        F.array_sort(F.collect_set("source_file")).alias("_files"),
    )
    return g.select(
        *MISSION_KEY, "n_files", "chosen_file",
        F.array_remove("_files", F.col("chosen_file")).alias("dropped_files"),
    )


def current_rows(level: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of a survey level that come from their cruise's chosen file.

    A left-semi join against the per-cruise choice: it never duplicates or
    reorders rows, and identical repeated rows of the chosen file stay.
    """
    files = chosen.select(*MISSION_KEY, F.col("chosen_file").alias("source_file"))
    return level.join(files, on=MISSION_KEY + ["source_file"], how="left_semi")
