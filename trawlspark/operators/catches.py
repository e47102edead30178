"""Catch filtering, imputation, merging of split parts and swept-area density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawlspark import defaults
from trawlspark.defaults import TOW_KEY
from trawlspark.functions.columns import swept_area_density
from trawlspark.operators.dimensions import checked_broadcast, checked_rows, null_safe_join_condition

IDENTIFIERS = ("aphia", "commonname", "scientificname")
# Measures summed when the parts of one species in a tow are merged.
MERGED_SUMS = ["catchweight", "catchvolume", "catchcount", "lengthsampleweight",
               "lengthsamplevolume", "lengthsamplecount", "specimensamplecount",
               "agesamplecount"]
MERGE_KEY = TOW_KEY + ["aphia"]


def lowered_identifiers(df: DataFrame) -> list[Column]:
    return [F.lower(F.col(c)).alias(f"_id_{c}") for c in IDENTIFIERS]


def identifier_groups(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Groups matched by each distinct identifier triple of ``df``.

    A triple ``(lower(aphia), lower(commonname), lower(scientificname))``
    matches a group when any of its values equals a lower-cased alias of the
    group, whole value only.  Working on distinct triples keeps the alias
    join as small as the species vocabulary, however many catches there are.
    Returns ``_id_*`` columns plus ``group`` and ``group_order``, one row per
    matching (triple, group).
    """
    triples = df.select(*lowered_identifiers(df)).distinct()
    idcols = [f"_id_{c}" for c in IDENTIFIERS]
    exploded = triples.select(*idcols, F.explode(F.array(*idcols)).alias("_ident")) \
        .where(F.col("_ident").isNotNull())
    al = aliases.select(F.lower("alias").alias("_ident"), "group").distinct()
    orders = aliases.groupBy("group").agg(F.min("group_order").alias("group_order"))
    return exploded.join(al, "_ident").select(*idcols, "group").distinct().join(orders, "group")


def attach_by_identifiers(df: DataFrame, matched: DataFrame) -> DataFrame:
    """Join rows to matched triples on their lower-cased identifiers (nulls match nulls)."""
    idcols = [f"_id_{c}" for c in IDENTIFIERS]
    left = df.select("*", *lowered_identifiers(df))
    joined = left.join(matched, null_safe_join_condition(left, matched, idcols), "inner")
    return joined.select(*[left[c] for c in df.columns],
                         *[matched[c] for c in matched.columns if c not in idcols])


def keep_catches(catches: DataFrame, species_group: DataFrame,
                 groups=None, alias_groups=None) -> DataFrame:
    """Catches of fish groups 10 or 13, or of the krill, amphipod and jellyfish groups."""
    groups = defaults.KEPT_CATCH_GROUPS if groups is None else groups
    alias_groups = defaults.KEPT_ALIAS_GROUPS if alias_groups is None else alias_groups
    aliases = [r[0] for r in checked_rows(
        species_group.where(F.col("group").isin(*alias_groups) & F.col("alias").isNotNull())
        .select(F.lower("alias")).distinct(), "aliases of the kept groups")]
    keep = F.coalesce(F.col("group").isin(*groups), F.lit(False))
    for name in IDENTIFIERS:
        keep |= F.coalesce(F.lower(name).isin(aliases), F.lit(False))
    return catches.where(keep)


def impute_catch(catches: DataFrame) -> DataFrame:
    """Fill a missing catch count and weight from the length sample.

    Both columns are decided on the original count, and the weight is taken
    from the sample even when that is null.
    """
    fill = F.col("catchcount").isNull() & F.col("lengthsamplecount").isNotNull()
    return catches.withColumns({
        "catchcount": F.when(fill, F.col("lengthsamplecount")).otherwise(F.col("catchcount")),
        "catchweight": F.when(fill, F.col("lengthsampleweight")).otherwise(F.col("catchweight")),
    })


def _first_part_order() -> Column:
    return F.struct("row_order", "catchsampleid")


def split_catch_keys(catches: DataFrame) -> DataFrame:
    """Species of a tow recorded as more than one catch part (a null aphia is one species)."""
    g = catches.groupBy(*MERGE_KEY).agg(
        F.count(F.lit(1)).alias("n_parts"),
        F.min_by("catchsampleid", _first_part_order()).alias("first_catchsampleid"))
    return g.where(F.col("n_parts") > 1)


def _strict_sum(c: str) -> Column:
    """Sum that is null when any member is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(c)


def merge_catch_parts(catches: DataFrame) -> DataFrame:
    """One row per tow and species: measures summed strictly, the rest from the first part.

    The first part is the one with the smallest ``(row_order, catchsampleid)``.
    ``min_by`` on a struct is a partial aggregate, so hot tows are combined
    map-side before the shuffle rather than sorted as one window partition.
    """
    others = [c for c in catches.columns if c not in MERGE_KEY and c not in MERGED_SUMS]
    sums = [c for c in MERGED_SUMS if c in catches.columns]
    g = catches.groupBy(*MERGE_KEY).agg(
        *[_strict_sum(c) for c in sums],
        F.min_by(F.struct(*others), _first_part_order()).alias("_first"))
    return g.select(*MERGE_KEY, *[F.col(f"_first.{c}").alias(c) for c in others], *sums)


def depth_layer_flags(merged: DataFrame, limit: int = defaults.MAX_DEPTH_LAYERS) -> DataFrame:
    """Mark rows rejected for too many (or, in such years, unknown) depth layers.

    A year is checked only if at least one of its rows has more than ``limit``
    layers; then rows over the limit and rows with unknown layers go.  The
    per-year flag is a small aggregate, size-checked and broadcast back, so
    no year is ever held in one task.
    """
    years = checked_broadcast(merged.groupBy("survey_year").agg(
        F.max(F.coalesce(F.col("layers") > limit, F.lit(False))).alias("_year_checked")))
    flagged = merged.join(years, "survey_year", "left")
    reason = (F.when(~F.col("_year_checked"), F.lit(None).cast("string"))
               .when(F.col("layers").isNull(), F.lit("null layers"))
               .when(F.col("layers") > limit, F.lit(f"over {limit}")))
    return flagged.withColumn("reject_reason", reason).drop("_year_checked")


def add_density(df: DataFrame) -> DataFrame:
    """Add swept-area ``density`` (from catchcount) and ``biomass`` (from catchweight)."""
    return df.withColumns({
        "density": swept_area_density("catchcount", "distance", "layers"),
        "biomass": swept_area_density("catchweight", "distance", "layers"),
    })


def missing_density_reason() -> Column:
    return (F.when(F.col("catchcount").isNull(), "no count")
             .when(F.col("distance").isNull(), "no distance")
             .when(F.col("layers").isNull(), "no layers")
             .when(F.col("distance") == 0, "zero distance"))
