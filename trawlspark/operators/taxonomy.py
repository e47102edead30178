"""Species-code corrections, scientific names and the taxon cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark.operators.dimensions import checked_broadcast

RECODED_FIELDS = ["catchcategory", "aphia", "commonname"]


def code_fix_rules(code_fix: DataFrame) -> DataFrame:
    """Reduce the correction table to one effective rule per key.

    Rules without ``norsknavn`` are code rules (one per ``tsn``); the others
    are code-and-name rules (one per ``(tsn, norsknavn)``).  Where a key has
    several rules the one with the greatest ``rule_order`` wins, so joining
    the rules never multiplies catch rows.
    """
    code = (code_fix.where(F.col("norsknavn").isNull())
            .groupBy("tsn")
            .agg(F.max_by("aphia", "rule_order").alias("aphia"),
                 F.count(F.lit(1)).alias("n_rules"))
            .select(F.lit("code").alias("kind"), "tsn",
                    F.lit(None).cast("string").alias("norsknavn"), "aphia",
                    F.lit(None).cast("string").alias("newtsn"),
                    F.lit(None).cast("string").alias("newcm"), "n_rules"))
    named = (code_fix.where(F.col("norsknavn").isNotNull())
             .groupBy("tsn", "norsknavn")
             .agg(F.max_by(F.struct("aphia", "newtsn", "newcm"), "rule_order").alias("r"),
                  F.count(F.lit(1)).alias("n_rules"))
             .select(F.lit("code_name").alias("kind"), "tsn", "norsknavn",
                     "r.aphia", "r.newtsn", "r.newcm", "n_rules"))
    return code.unionByName(named)


def recode_catches(catches: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply code-and-name renames, then per-code aphia corrections.

    Step 1 matches ``(catchcategory, commonname)`` exactly and replaces
    category, aphia and common name.  Step 2 matches the (possibly renamed)
    category and overwrites ``aphia``, also with null.  The rule tables are
    small and size-checked, so both joins are broadcast hash joins that keep
    the catch partitioning (shuffle joins if a rule table is over the bounds).
    """
    named = checked_broadcast(
        rules.where(F.col("kind") == "code_name").select(
            F.col("tsn").alias("_r1_tsn"), F.col("norsknavn").alias("_r1_name"),
            F.col("aphia").alias("_r1_aphia"), F.col("newtsn").alias("_r1_newtsn"),
            F.col("newcm").alias("_r1_newcm"), F.lit(True).alias("_r1_hit")))
    code = checked_broadcast(
        rules.where(F.col("kind") == "code").select(
            F.col("tsn").alias("_r2_tsn"), F.col("aphia").alias("_r2_aphia"),
            F.lit(True).alias("_r2_hit")))
    cols = catches.columns
    step1 = catches.join(
        named,
        (catches["catchcategory"] == named["_r1_tsn"]) & (catches["commonname"] == named["_r1_name"]),
        "left")
    hit1 = F.col("_r1_hit").isNotNull()
    step1 = step1.select(*[
        F.when(hit1, F.col("_r1_newtsn")).otherwise(F.col("catchcategory")).alias("catchcategory")
        if c == "catchcategory" else
        F.when(hit1, F.col("_r1_aphia")).otherwise(F.col("aphia")).alias("aphia")
        if c == "aphia" else
        F.when(hit1, F.col("_r1_newcm")).otherwise(F.col("commonname")).alias("commonname")
        if c == "commonname" else F.col(c)
        for c in cols])
    step2 = step1.join(code, step1["catchcategory"] == code["_r2_tsn"], "left")
    hit2 = F.col("_r2_hit").isNotNull()
    return step2.select(*[
        F.when(hit2, F.col("_r2_aphia")).otherwise(F.col("aphia")).alias("aphia")
        if c == "aphia" else F.col(c) for c in cols])


def attach_scientific_names(catches: DataFrame, taxon: DataFrame) -> DataFrame:
    """Replace ``scientificname`` by the taxon name of ``aphia``, else the common name."""
    names = checked_broadcast(
        taxon.select(F.col("aphiaid").alias("_tx_aphia"),
                     F.col("scientificname").alias("_tx_name")))
    joined = catches.join(names, catches["aphia"] == names["_tx_aphia"], "left")
    return joined.select(*[
        F.coalesce(F.col("_tx_name"), F.col("commonname")).alias("scientificname")
        if c == "scientificname" else F.col(c) for c in catches.columns])


def distinct_taxa(raw_catches: DataFrame, recoded: DataFrame) -> DataFrame:
    """Distinct non-null codes as stored and after correction, with where each occurs."""
    raw = raw_catches.where(F.col("aphia").isNotNull()).select("aphia").distinct() \
        .withColumn("in_raw", F.lit(True))
    rec = recoded.where(F.col("aphia").isNotNull()).select("aphia").distinct() \
        .withColumn("in_recoded", F.lit(True))
    return raw.join(rec, "aphia", "full").select(
        "aphia",
        F.coalesce("in_raw", F.lit(False)).alias("in_raw"),
        F.coalesce("in_recoded", F.lit(False)).alias("in_recoded"))


def refresh_taxa(seen_codes: DataFrame, taxon: DataFrame) -> DataFrame:
    """The local cache extended by registry entries for newly seen codes.

    Known codes are the ``cache`` rows; registry rows are added only for codes
    seen in catches that the cache lacks.  Applying it to its own result adds
    nothing.
    """
    cache = taxon.where(F.col("origin") == "cache")
    new_codes = seen_codes.select(F.col("aphia").alias("aphiaid")).distinct() \
        .join(cache.select("aphiaid"), "aphiaid", "left_anti")
    added = taxon.where(F.col("origin") == "registry").join(new_codes, "aphiaid", "left_semi")
    return cache.unionByName(added).select("aphiaid", "scientificname", "origin")
