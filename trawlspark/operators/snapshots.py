"""What a newer snapshot of a cruise file changed in its records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawlspark.defaults import CATCH_KEY, MISSION_KEY, TOW_KEY

#: The key that a record of each level has within its file.
RECORD_KEYS = {"fishstation": TOW_KEY, "catchsample": CATCH_KEY, "individual": CATCH_KEY + ["specimenid"]}
KEY_TYPES = {"serialnumber": "long", "catchsampleid": "int", "specimenid": "int"}
POSITION = ["source_file", "row_order"]


def neighbouring_files(chosen: DataFrame) -> DataFrame:
    """Each cruise file with the next newer one of its cruise: ``old_file, new_file`` per mission key.

    ``chosen`` is the choice of current files; names sort by their snapshot.
    """
    files = F.array_sort(F.array_append("dropped_files", F.col("chosen_file")))
    several = chosen.where(F.size("dropped_files") > 0).select(*MISSION_KEY, files.alias("files"))
    pairs = F.transform(F.sequence(F.lit(1), F.size("files") - 1), lambda i: F.struct(
        F.get("files", i - 1).alias("old_file"), F.get("files", i).alias("new_file")))
    return several.select(*MISSION_KEY, F.explode(pairs).alias("pair")).select(*MISSION_KEY, "pair.*")


def _differ(column: str) -> Column:
    """Whether the old and the new rows hold different values in a column."""
    a, b = (F.transform(rows, lambda row: row[column]) for rows in ("old", "new"))
    return (F.size(F.array_except(a, b)) > 0) | (F.size(F.array_except(b, a)) > 0)


def _level_changes(records: DataFrame, pairs: DataFrame, level: str) -> DataFrame:
    key = RECORD_KEYS[level]
    compared = sorted(c for c in records.columns if c not in key + POSITION)
    sides = F.array(F.struct(F.col("new_file").alias("source_file"), F.lit(True).alias("newer")),
                    F.struct(F.col("old_file").alias("source_file"), F.lit(False).alias("newer")))
    roles = pairs.select("*", F.explode(sides).alias("side")).select(*MISSION_KEY, "old_file", "new_file", "side.*")
    row = F.struct(*compared)
    found = records.join(roles, MISSION_KEY + ["source_file"]).groupBy(*key, "old_file", "new_file").agg(
        F.array_sort(F.collect_set(F.when(~F.col("newer"), row))).alias("old"),
        F.array_sort(F.collect_set(F.when(F.col("newer"), row))).alias("new")).where("old <> new")
    both = (F.size("old") > 0) & (F.size("new") > 0)
    changed = F.array_compact(F.array(*(
        F.when(both & _differ(c), F.lit(c)) for c in compared)))
    found = found.withColumn("changed_columns", changed).where(~both | (F.size("changed_columns") > 0))
    change = F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "removed").otherwise("changed")
    return found.select(*MISSION_KEY, "old_file", "new_file", F.lit(level).alias("level"),
                        *((F.col(k) if k in key else F.lit(None)).cast(t).alias(k) for k, t in KEY_TYPES.items()),
                        change.alias("change"), "changed_columns")


def snapshot_changes(chosen: DataFrame, levels: dict[str, DataFrame]) -> DataFrame:
    """Records that a newer file of a cruise added, removed or changed, with the changed columns.

    ``levels`` holds the tows, catches and specimens of all files.  A record is
    known by its key.  Where a key occurs several times in a file, the distinct
    values of each column are compared, so repeated records and their order
    change nothing.  Only cruises with several files are shuffled, each record
    under its own key.
    """
    pairs = neighbouring_files(chosen)
    found = None
    for level in RECORD_KEYS:
        part = _level_changes(levels[level], pairs, level)
        found = part if found is None else found.unionByName(part)
    return found
