"""Length classes, capture efficiency and raised length distributions.

Specimen tables are the largest input and one haul can hold a large share of
all fish, so everything here is a partial (map-side combinable) aggregate:
counts, sums, min, max and averages.  No fish list is ever gathered per
catch or per tow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawlspark import defaults
from trawlspark.defaults import TOW_KEY
from trawlspark.functions.columns import (
    capture_efficiency,
    length_class,
    length_label,
    raise_length_distribution,
    swept_area_density,
)
from trawlspark.operators.dimensions import checked_rows, unique_labels

# Tow and catch attributes that key the per-tow length summary.
SUMMARY_TOW_KEY = ["survey_year", "platformname", "station", "stratum", "serialnumber",
                   "stationstartdate", "stationstarttime", "stationstopdate", "stationstoptime",
                   "lat", "lon", "distance", "layers", "aphia", "scientificname",
                   "catchcount", "lengthsamplecount"]
SUMMARY_KEY = SUMMARY_TOW_KEY + ["lgr", "lengthgroup"]


def surviving_catch_ids(parts: DataFrame, merged: DataFrame) -> DataFrame:
    """Map each catch part to the catch id its merged species row kept.

    ``parts`` are the imputed catch parts, ``merged`` the merged rows (one per
    tow and species, before the tow join).
    """
    p = parts.select(*TOW_KEY, F.col("catchsampleid").alias("original_catchsampleid"),
                     "aphia").distinct()
    m = merged.select(*TOW_KEY, "aphia", F.col("catchsampleid").alias("_surviving"))
    cond = [p[c] == m[c] for c in TOW_KEY] + [p["aphia"].eqNullSafe(m["aphia"])]
    return p.join(m, cond, "inner").select(
        *[p[c] for c in TOW_KEY], "original_catchsampleid",
        F.col("_surviving").alias("catchsampleid")).distinct()


def catches_of_parts(id_map: DataFrame, density: DataFrame, catch_columns: list[str]) -> DataFrame:
    """Every catch part with the columns ``catch_columns`` of its merged, depth-checked catch row.

    Parts that were not kept, and parts of rejected rows, are absent.
    """
    d = density.select(*TOW_KEY, "catchsampleid", *catch_columns)
    return id_map.join(d, TOW_KEY + ["catchsampleid"], "inner")


def reparent_individuals(fish: DataFrame, parts: DataFrame) -> DataFrame:
    """Attach fish to the catch row of their part (see ``catches_of_parts``).

    Fish of absent parts drop out.  Repeated fish rows stay repeated.
    """
    f = fish.select(*TOW_KEY, F.col("catchsampleid").alias("original_catchsampleid"),
                    "specimenid", "length")
    return f.join(parts, TOW_KEY + ["original_catchsampleid"], "inner")


def catch_lengths(fish: DataFrame, parts: DataFrame) -> DataFrame:
    """Every catch part that has fish, with its catch row and ``classes``, its fish counted by length class.

    Fish are counted where they are read and only the counts are shuffled, so
    the largest haul is a few hundred classes.  They are gathered before the
    part's catch row joins them, which is thus there once and not per class.
    Fish without a length form a class of their own, whose ``lgr`` and length
    columns are null.
    """
    key = TOW_KEY + ["original_catchsampleid"]
    counts = (fish.select(*TOW_KEY, F.col("catchsampleid").alias("original_catchsampleid"),
                          "length", length_class("length").alias("lgr"))
              .groupBy(*key, "lgr")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("sum_length"),
                   F.min("length").alias("min_length"), F.max("length").alias("max_length")))
    gathered = counts.repartition(*key).groupBy(*key).agg(
        F.collect_list(F.struct("lgr", "n", "sum_length", "min_length", "max_length")).alias("classes"))
    return gathered.join(parts, key, "inner")


def length_counts(fish: DataFrame, parts: DataFrame) -> DataFrame:
    """Fish of every catch part counted by length class, attached to the part's catch row."""
    return class_rows(catch_lengths(fish, parts))


def class_rows(lengths: DataFrame) -> DataFrame:
    """One row per catch part and length class of ``lengths`` (see ``catch_lengths``)."""
    return (lengths.select(*[c for c in lengths.columns if c != "classes"], F.inline("classes"))
            .withColumn("lengthgroup", length_label("lgr"))
            .withColumn("sum_keff", F.col("n") * capture_efficiency("aphia", "lgr")))


def with_length_classes(fish: DataFrame) -> DataFrame:
    """Add ``lgr``, ``lengthgroup`` and ``keff`` to fish rows."""
    return fish.withColumn("lgr", length_class("length")) \
        .withColumn("lengthgroup", length_label("lgr")) \
        .withColumn("keff", capture_efficiency("aphia", "lgr"))


def _length_measures(n: str) -> list[Column]:
    """Fish count ``n``, length mean, min and max (null if any length is null) and summed keff."""
    known = F.count("sum_length") == F.count(F.lit(1))
    return [F.sum("n").alias(n),
            F.when(known, F.sum("sum_length") / F.sum("n")).alias("avg_length"),
            F.when(known, F.min("min_length")).alias("min_length"),
            F.when(known, F.max("max_length")).alias("max_length"),
            F.sum("sum_keff").alias("sum_keff")]


def length_stats(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Length statistics of the counted fish (see ``length_counts``) by ``keys``."""
    return counts.groupBy(*keys).agg(*_length_measures("n_fish"))


def _added(classes: Column) -> Column:
    """Classes of several catch parts, those of the same ``lgr`` added up."""
    def add(a: Column, b: Column) -> Column:
        return F.when(a.isNull(), b).otherwise(F.struct(
            b["lgr"].alias("lgr"), (a["n"] + b["n"]).alias("n"), (a["sum_length"] + b["sum_length"]).alias("sum_length"),
            F.least(a["min_length"], b["min_length"]).alias("min_length"),
            F.greatest(a["max_length"], b["max_length"]).alias("max_length")))
    kind = "struct<lgr:double,n:bigint,sum_length:double,min_length:double,max_length:double>"
    return F.transform(F.array_distinct(F.transform(classes, lambda c: c["lgr"])), lambda lgr: F.aggregate(
        F.filter(classes, lambda c: c["lgr"].eqNullSafe(lgr)), F.lit(None).cast(kind), add))


def tow_lengths(lengths: DataFrame) -> DataFrame:
    """One row per tow and species with ``classes``: counts, proportion and raised numbers by length class.

    A tow's attributes are long and its classes many, so they are never
    multiplied before a shuffle.
    """
    parts = lengths.groupBy(*SUMMARY_TOW_KEY).agg(F.collect_list("classes").alias("_parts"))
    merged = F.when(F.size("_parts") == 1, F.col("_parts")[0]).otherwise(_added(F.flatten("_parts")))
    lsc = F.col("lengthsamplecount")

    def measures(c: Column) -> Column:
        n = c["n"]
        sum_keff = n * capture_efficiency("aphia", c["lgr"])
        proportion = F.when(lsc.isNull() | (lsc == 0), F.lit(None).cast("double")) \
            .otherwise(n.cast("double") / lsc.cast("double"))
        plain, corrected = raise_length_distribution("catchcount", n, sum_keff, proportion)
        return F.struct(
            c["lgr"].alias("lgr"), length_label(c["lgr"]).alias("lengthgroup"), n.alias("n"),
            (c["sum_length"] / n).alias("avg_length"), c["min_length"].alias("min_length"),
            c["max_length"].alias("max_length"), sum_keff.alias("sum_keff"), proportion.alias("proportion"),
            plain.alias("lengthdistribution"), corrected.alias("lengthdistribution_keff"))
    return parts.select(*SUMMARY_TOW_KEY, merged.alias("classes")).withColumn("classes", F.transform("classes", measures))


def length_class_summary(tows: DataFrame) -> DataFrame:
    """Per tow, species and length class: counts, proportion and raised numbers (see ``tow_lengths``)."""
    return tows.select(*SUMMARY_TOW_KEY, F.inline("classes"))


def corrected_tow_density(tows: DataFrame, species=None) -> DataFrame:
    """Per tow and efficiency-curve species: density from the catch and from corrected lengths."""
    species = defaults.KEFF_SPECIES if species is None else species
    raised = F.transform(F.filter("classes", lambda c: c["lgr"].isNotNull()), lambda c: c["lengthdistribution_keff"])
    total = F.aggregate(raised, F.lit(0.0), lambda a, v: a + F.coalesce(v, F.lit(0.0)))
    return tows.where(F.col("aphia").isin(*species)).select(*SUMMARY_TOW_KEY, total.alias("sumkeff")) \
        .withColumn("density", swept_area_density("catchcount", "distance", "layers")) \
        .withColumn("density_keff", swept_area_density("sumkeff", "distance", "layers"))


def length_frequency(summary: DataFrame, species=None) -> DataFrame:
    """Raised length frequency per species and class over all tows of a year.

    Class totals are aggregated first; the species percentages are then a
    window over a species' classes only, a few hundred rows at most.
    """
    species = defaults.KEFF_SPECIES if species is None else species
    is_keff = F.col("aphia").isin(*species)
    g = (summary.where(F.col("lgr").isNotNull())
         .groupBy("survey_year", "scientificname", "lgr")
         .agg(F.min("lengthgroup").alias("lengthgroup"),
              F.coalesce(F.sum("lengthdistribution"), F.lit(0.0)).alias("frequency"),
              F.coalesce(F.sum(F.when(is_keff, F.col("lengthdistribution_keff"))),
                         F.lit(0.0)).alias("_fk"),
              F.max(is_keff).alias("_has_keff")))
    w = Window.partitionBy("survey_year", "scientificname")
    total = F.sum("frequency").over(w)
    species_keff = F.max("_has_keff").over(w)
    g = g.withColumn("_total", total).withColumn("_species_keff", species_keff)
    g = g.withColumn("frequency_keff", F.when(F.col("_species_keff"), F.col("_fk")))
    g = g.withColumn("_total_k", F.sum("frequency_keff").over(w))
    pct = lambda v, t: F.when(t.isNull() | (t == 0), F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * v / t)
    return g.select("survey_year", "scientificname", "lgr", "lengthgroup", "frequency",
                    pct(F.col("frequency"), F.col("_total")).alias("percent"),
                    "frequency_keff",
                    pct(F.col("frequency_keff"), F.col("_total_k")).alias("percent_keff"))


def length_class_order(summary: DataFrame) -> DataFrame:
    """Length classes of each year numbered by their numeric value."""
    classes = summary.where(F.col("lgr").isNotNull()) \
        .groupBy("survey_year", "lgr").agg(F.min("lengthgroup").alias("lengthgroup"))
    w = Window.partitionBy("survey_year").orderBy("lgr")
    return classes.withColumn("class_order", F.row_number().over(w))


LENGTH_MEASURES = ["n", "proportion", "lengthdistribution", "sum_keff", "lengthdistribution_keff"]


NO_LENGTH = "no length"


def length_class_matrix(tows: DataFrame, order: DataFrame) -> DataFrame:
    """Wide tables: one row per tow, species and measure, one column per length class.

    Columns follow the numeric class order, and fish without a length have the
    last one.  A class that a tow lacks is 0; a measure that can't be computed
    for a class stays null.  The class list is small (one per half centimetre)
    and is size-checked before it becomes columns.  Each row of ``tows`` (see
    ``tow_lengths``) is spread where it lies, its classes looked up once for
    all measures.  Tows are put in order of their year before they are spread, so
    that writing by year needn't order the wide rows.
    """
    labels = [r["lengthgroup"] for r in checked_rows(
        order.groupBy("lengthgroup").agg(F.min("lgr").alias("lgr")).orderBy("lgr"),
        "length classes")] + [NO_LENGTH]

    # Where each column's class stands among the tow's, from 1; 0, where it is absent, is the 0 put before the values.
    places = F.transform(F.array(*map(F.lit, labels[:-1])), lambda label: F.array_position(F.col("classes.lengthgroup"), label))
    unknown = F.array_position(F.transform("classes", lambda c: c["lengthgroup"].isNull()), True)
    placed = tows.sortWithinPartitions("survey_year").select(*SUMMARY_TOW_KEY, "classes", places.alias("places"), unknown.alias("unknown"))
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.concat(
        F.array(F.lit(0.0)), F.col(f"classes.{m}").cast("array<double>")).alias("held")) for m in LENGTH_MEASURES])
    long = placed.select(*SUMMARY_TOW_KEY, "places", "unknown", F.inline(measures))
    at = [F.col("places")[i] for i in range(len(labels) - 1)] + [F.col("unknown")]
    return long.select(*SUMMARY_TOW_KEY, "measure", *(F.col("held")[place].alias(label) for place, label in zip(at, labels)))


NO_NAME = "no name"


def transpose_frequency(freq: DataFrame) -> DataFrame:
    """Length classes as rows and species as columns, plain and corrected percentages.

    A class that a species lacks in a year is 0 % if the species has other
    classes with a percentage that year, else null.  Fish without a scientific
    name share the last column.
    """
    freq = freq.withColumn("_name", F.coalesce("scientificname", F.lit(NO_NAME)))
    names = [r["_name"] for r in checked_rows(
        freq.select("_name").distinct().orderBy(F.col("_name") == NO_NAME, "_name"), "species names")]
    labels = dict(zip(names, unique_labels(names)))
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("percent", "percent_keff")])
    label_map = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(labels[n]))])
    long = freq.select("survey_year", "lgr", "lengthgroup", F.explode(measures).alias("_m"),
                       F.try_element_at(label_map, F.col("_name")).alias("_species")).select("*", "_m.*").drop("_m")
    ordered = [labels[n] for n in names]
    wide = long.groupBy("survey_year", "measure", "lgr", "lengthgroup").pivot("_species", ordered).agg(F.sum("value"))
    year = Window.partitionBy("survey_year", "measure")
    return wide.select("survey_year", "measure", "lgr", "lengthgroup", *(
        F.coalesce(F.col(f"`{c}`"), F.when(F.count(F.col(f"`{c}`")).over(year) > 0, F.lit(0.0))).alias(c)
        for c in ordered))


def abundance_at_length(summary: DataFrame, means: DataFrame, coverage: DataFrame, species=None,
                        divisor: float = defaults.INDEX_DIVISOR) -> DataFrame:
    """Fish of each length class in the surveyed area (millions), plain and corrected for the net.

    Densities by length are averaged over all tows of a stratum that count in
    the indices, so tows without such fish count as zero, and raised by its
    surveyed area.
    """
    species = defaults.KEFF_SPECIES if species is None else species
    rows = summary.where(F.col("aphia").isin(*species) & F.col("lgr").isNotNull())
    sums = rows.groupBy("survey_year", "stratum", "aphia", "lgr").agg(
        F.min("lengthgroup").alias("lengthgroup"),
        *(F.sum(swept_area_density(c, "distance", "layers")).alias(c) for c in ("lengthdistribution", "lengthdistribution_keff")))
    tows = means.groupBy("survey_year", "stratum").agg(F.max("n_tows").alias("n_tows"))
    area = coverage.join(tows, ["survey_year", "stratum"]).select(
        "survey_year", "stratum", (F.col("coverage") / F.col("n_tows") / F.lit(divisor)).alias("raise"))
    raised = sums.join(area, ["survey_year", "stratum"], "left")
    return raised.groupBy("survey_year", "aphia", "lgr").agg(
        F.min("lengthgroup").alias("lengthgroup"),
        *(F.coalesce(F.sum(F.col(c) * F.col("raise")), F.lit(0.0)).alias(name)
          for c, name in (("lengthdistribution", "abundance"), ("lengthdistribution_keff", "abundance_keff"))))


def fish_condition(fish: DataFrame, parts: DataFrame) -> DataFrame:
    """How heavy the fish of a year were for their length, compared with all years of their species.

    Weight grows with a power of length, so logarithms lie near a line (Le Cren,
    1951).  Fish of one catch part and length are summed before they are joined
    to their species, so the largest haul is a few hundred rows.
    """
    measured = fish.where((F.col("length") > 0) & (F.col("individualweight") > 0)).select(
        *TOW_KEY, F.col("catchsampleid").alias("original_catchsampleid"), "length", "individualweight")
    sums = measured.groupBy(*TOW_KEY, "original_catchsampleid", "length").agg(
        F.count(F.lit(1)).alias("n"), F.sum("individualweight").alias("weight"),
        F.sum(F.log10("individualweight")).alias("y"))
    sums = sums.join(parts.where(F.col("aphia").isNotNull()), TOW_KEY + ["original_catchsampleid"]).groupBy(
        "survey_year", "aphia", "length").agg(*(F.sum(c).alias(c) for c in ("n", "weight", "y")))
    x, n = F.log10("length"), F.col("n")
    line = sums.groupBy("aphia").agg(
        F.sum("n").alias("_n"), F.sum(n * x).alias("_x"), F.sum("y").alias("_y"), F.sum(x * F.col("y")).alias("_xy"),
        F.sum(n * x * x).alias("_xx"), (F.min("length") < F.max("length")).alias("_several"))
    slope = F.when(F.col("_several"), (F.col("_n") * F.col("_xy") - F.col("_x") * F.col("_y"))
                   / (F.col("_n") * F.col("_xx") - F.col("_x") * F.col("_x")))
    line = line.withColumn("slope", slope).select(
        "aphia", "slope", ((F.col("_y") - F.col("slope") * F.col("_x")) / F.col("_n")).alias("intercept"))
    usual = F.pow(F.lit(10.0), F.col("intercept") + F.col("slope") * x)
    return sums.join(line, "aphia").groupBy("survey_year", "aphia").agg(
        F.sum("n").alias("n_fish"), F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        (F.sum(F.col("weight") / usual) / F.sum("n")).alias("condition"))
