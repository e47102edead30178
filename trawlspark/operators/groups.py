"""Reporting groups: assignment, per-tow totals and stratum means.

Groups overlap (a family and one of its species, or a "total" group and its
parts), so a catch row is assigned to every group that lists it and group
values are never added together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawlspark.defaults import TOW_KEY
from trawlspark.operators.catches import attach_by_identifiers, identifier_groups
from trawlspark.operators.dimensions import checked_broadcast, checked_rows
from trawlspark.operators.wide import held_values, values_by_name


def group_dimension(species_group: DataFrame) -> list[tuple[str, int]]:
    """The reporting groups with their output order, as a short checked list."""
    rows = checked_rows(species_group.groupBy("group").agg(F.min("group_order").alias("o")),
                        "species groups")
    return sorted(((r["group"], int(r["o"])) for r in rows), key=lambda t: (t[1], t[0]))


def groups_array(groups: list[tuple[str, int]]) -> Column:
    """Literal array of ``struct(group, group_order)`` for exploding per row."""
    return F.array(*[F.struct(F.lit(g).alias("group"), F.lit(o).alias("group_order"))
                     for g, o in groups])


def assign_groups(density: DataFrame, species_group: DataFrame) -> DataFrame:
    """One row per (density row, matching group), with ``group`` and ``group_order``.

    The catch's own ``group`` code is replaced by the reporting group.
    """
    rows = density.drop("group", "group_order")
    matched = checked_broadcast(identifier_groups(rows, species_group))
    return attach_by_identifiers(rows, matched)


def tow_group_totals(density: DataFrame, assigned: DataFrame,
                     groups: list[tuple[str, int]]) -> DataFrame:
    """Density and biomass of every group in every tow with a surviving catch row.

    A tow's sums are gathered in one row before they are laid over the group
    list, so that only what was caught is shuffled and not the zeros.
    """
    tows = density.select(*TOW_KEY, "stratum").distinct()
    return tows.join(values_by_name(assigned, "group"), TOW_KEY, "left").select(
        *TOW_KEY, "stratum", "held", F.inline(groups_array(groups))).select(
        *TOW_KEY, "stratum", "group", "group_order", *held_values("group"))


def stratum_group_means(totals: DataFrame) -> DataFrame:
    """Unweighted mean per stratum and group over the stratum's tows, zeros included."""
    return (totals.where(F.col("stratum").isNotNull())
            .groupBy("survey_year", "stratum", "group")
            .agg(F.min("group_order").alias("group_order"),
                 F.count(F.lit(1)).alias("n_tows"),
                 F.avg("density").alias("mean_density"),
                 F.avg("biomass").alias("mean_biomass")))


def group_alias_overlaps(species_group: DataFrame) -> DataFrame:
    """Lower-cased aliases that place a catch in two or more groups."""
    orders = species_group.groupBy("group").agg(F.min("group_order").alias("o"))
    pairs = species_group.select(F.lower("alias").alias("alias_lower"), "group").distinct() \
        .join(orders, "group")
    g = pairs.groupBy("alias_lower").agg(
        F.array_sort(F.collect_list(F.struct("o", "group"))).alias("_g"))
    return g.select("alias_lower", F.transform("_g", lambda s: s["group"]).alias("groups"),
                    F.size("_g").alias("n_groups")).where(F.col("n_groups") >= 2)


def species_density_matrix(density: DataFrame) -> DataFrame:
    """Tow x species density and biomass in long form, zero where a tow lacks a species.

    A tow's sums are gathered in one row, which is joined to the species of its
    year on ``survey_year``: an equi-join whose output is exactly the matrix, no
    wider.  The species list is small and size-checked, so it is broadcast and
    every partition of tows is expanded where it lies; joining on the few year
    keys by shuffling would build a whole year's matrix in one task.
    """
    species = checked_broadcast(density.select("survey_year", "scientificname").distinct())
    return values_by_name(density, "scientificname").join(species, "survey_year").select(
        *TOW_KEY, "scientificname", *held_values("scientificname"))
