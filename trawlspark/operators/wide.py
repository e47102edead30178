"""Wide tow tables: one row per tow, one column per species or reporting group.

The columns of a year are the species caught in it, so they differ between
years.  All years are therefore built as one table whose rows hold the year's
values in arrays of equal length and order; an array becomes columns only when
one year is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawlspark.defaults import TOW_KEY
from trawlspark.operators.dimensions import checked_broadcast, unique_labels

MEASURES = ("density", "biomass")
NO_NAME = "no name"


def values_by_name(rows: DataFrame, name: str) -> DataFrame:
    """``held``: per tow, a map from each name to itself with its summed density and biomass.

    Names stand in a struct, which unlike a plain key may be null.  A tow has few
    rows, so they are brought together once and summed and gathered there.
    """
    sums = rows.select(*TOW_KEY, name, *MEASURES).repartition(*TOW_KEY).groupBy(*TOW_KEY, name).agg(*(F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES))
    entry = F.struct(F.struct(name).alias("key"), F.struct(name, *MEASURES).alias("value"))
    return sums.groupBy(*TOW_KEY).agg(F.map_from_entries(F.collect_list(entry)).alias("held"))


def held_values(name: str) -> list[Column]:
    """Density and biomass in ``held`` of the row's own name; zero where it is absent."""
    entry = F.try_element_at("held", F.struct(name))
    return [F.coalesce(entry[m], F.lit(0.0)).alias(m) for m in MEASURES]


def _placed(names: Column, name: str) -> Column:
    """The values in ``held`` of every name of the array ``names``."""
    return F.transform(names, lambda each: F.coalesce(
        F.try_element_at("held", F.struct(each.alias(name))),
        F.struct(each.alias(name), *(F.lit(0.0).alias(m) for m in MEASURES))))


def wide_tows(tows: DataFrame, density: DataFrame, assigned: DataFrame, groups: list[tuple[str, int]]) -> DataFrame:
    """Every tow with a catch row in ``density``, with arrays ``species`` and ``groups`` of its values.

    ``species`` lists all scientific names that the year has, null first, and
    ``groups`` all reporting groups in output order; a tow has zeros for what it
    lacks.  A repeated tow row stays repeated.  A tow's catches are summed before
    they are joined to it, so what is shuffled follows the catches, not the
    zeros.
    """
    caught = density.select("survey_year", "scientificname").distinct()
    names = F.array_sort(F.collect_list(F.struct("scientificname")))
    by_year = caught.groupBy("survey_year").agg(F.transform(names, lambda s: s["scientificname"]).alias("names"))
    found = tows.join(values_by_name(density, "scientificname"), TOW_KEY).join(checked_broadcast(by_year), "survey_year")
    found = found.withColumn("species", _placed(F.col("names"), "scientificname")).drop("held", "names")
    found = found.join(values_by_name(assigned, "group"), TOW_KEY, "left")
    return found.withColumn("groups", _placed(F.array(*(F.lit(g) for g, _ in groups)), "group")).drop("held")


def value_columns(rows: DataFrame, array: str, names: list[str | None], measure: str) -> DataFrame:
    """``rows`` with one column per name in place of the arrays; ``names`` is the order of ``array``.

    Names that Spark can't tell apart, or that a column of the tow has, get a
    number.
    """
    kept = [c for c in rows.columns if c not in ("species", "groups")]
    labels = unique_labels([NO_NAME if n is None else n for n in names], kept)
    return rows.select(*kept, *(F.col(array)[i][measure].alias(label) for i, label in enumerate(labels)))
