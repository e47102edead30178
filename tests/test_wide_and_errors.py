"""Wide tow tables, standard errors of the indices and snapshot comparisons on rows worked out by hand."""

import os

import pytest
from frames import rows_of
from pyspark.sql import functions as F

from trawlspark.operators.currency import current_survey_files
from trawlspark.operators.dimensions import unique_labels
from trawlspark.operators.indices import index_precision
from trawlspark.operators.snapshots import snapshot_changes
from trawlspark.operators.wide import value_columns, wide_tows
from trawlspark.plans import jobs, pipeline
from trawlspark.plans.survey import Survey

TOW = "survey_year int, startyear int, platform string, missionnumber int, serialnumber long"


def tow(year, serial):
    return (year, year, "A", 1, serial)


def test_wide_tows(spark):
    """Two tows in 2019, one of them stored twice, one in 2020 and one without a catch."""
    tows = spark.createDataFrame([(*tow(2019, 1), 5.0), (*tow(2019, 1), 5.0), (*tow(2019, 2), None), (*tow(2020, 1), 7.0),
                                  (*tow(2020, 9), 1.0)], TOW + ", distance double")
    density = spark.createDataFrame(
        [(*tow(2019, 1), "Cod", 1.0, 10.0), (*tow(2019, 1), "Cod", 2.0, None), (*tow(2019, 1), None, 4.0, 40.0),
         (*tow(2019, 2), "cod", None, 3.0), (*tow(2020, 1), "Distance", 8.0, 0.5)],
        TOW + ", scientificname string, density double, biomass double")
    assigned = density.where("scientificname = 'Cod'").withColumn("group", F.lit("Fish"))
    rows = wide_tows(tows, density, assigned, [("Krill", 1), ("Fish", 2)])
    got = sorted(((r.survey_year, r.serialnumber, [tuple(v) for v in r.species], [tuple(v) for v in r.groups])
                  for r in rows.collect()), key=repr)
    first = (2019, 1, [(None, 4.0, 40.0), ("Cod", 3.0, 10.0), ("cod", 0.0, 0.0)], [("Krill", 0.0, 0.0), ("Fish", 3.0, 10.0)])
    assert got == [first, first,
                   (2019, 2, [(None, 0.0, 0.0), ("Cod", 0.0, 0.0), ("cod", 0.0, 3.0)], [("Krill", 0.0, 0.0), ("Fish", 0.0, 0.0)]),
                   (2020, 1, [("Distance", 8.0, 0.5)], [("Krill", 0.0, 0.0), ("Fish", 0.0, 0.0)])]
    wide = value_columns(rows.where("survey_year = 2019"), "species", [None, "Cod", "cod"], "biomass")
    assert wide.columns[5:] == ["distance", "no name", "Cod", "cod (2)"]
    assert sorted((r[4], *r[6:]) for r in wide.collect()) == [(1, 40.0, 10.0, 0.0)] * 2 + [(2, 0.0, 0.0, 3.0)]
    assert value_columns(rows, "species", ["Distance"], "density").columns[5:] == ["distance", "Distance (2)"]


def test_index_errors(spark):
    """Stratum A has densities 1, 3 and 5 (variance 4), B one tow, C none, D no area and E an unknown one."""
    totals = spark.createDataFrame(
        [(2020, s, "Cod", d, 10 * d) for s, d in [("A", 1.0), ("A", 3.0), ("A", 5.0), ("B", 9.0), ("D", 1.0), ("D", 2.0),
                                                   (None, 7.0), (None, 9.0)]],
        "survey_year int, stratum string, group string, density double, biomass double")
    coverage = spark.createDataFrame([("A", 2020, 300.0), ("B", 2020, 10.0), ("C", 2020, 5.0), ("D", 2020, 0.0), ("E", 2020, None)],
                                     "stratum string, survey_year int, coverage double")
    indices = spark.createDataFrame([(2020, "Cod", 1, 0.002, 0.02), (2020, "Krill", 2, 0.0, 0.0)],
                                    "survey_year int, group string, group_order int, abundance double, biomass double")
    once, krill = index_precision(indices, totals, coverage).orderBy("group_order").collect()
    error = 300 * (4 / 3) ** 0.5 / 1e6
    assert once[3:9] == pytest.approx((0.002, error, error / 0.002, 0.02, 10 * error, 10 * error / 0.02))
    assert once[9:] == krill[9:] == (1, 1)
    assert krill[3:9] == (0.0, 0.0, None, 0.0, 0.0, None)
    twice = index_precision(indices.withColumns({m: F.col(m) * 2 for m in ("abundance", "biomass")}), totals,
                            coverage.withColumn("coverage", F.col("coverage") * 2)).orderBy("group_order").first()
    assert twice.abundance_se == pytest.approx(2 * error) and twice.abundance_cv == pytest.approx(once.abundance_cv)


def test_three_files_of_a_cruise(spark):
    """Each file is compared with the one before; repeated and reordered records change nothing."""
    key = "survey_year int, startyear int, platform string, missionnumber int"
    files = ["f1", "f2", "f3"]
    mission = spark.createDataFrame([(2020, 2020, "A", 1, f) for f in files] + [(2020, 2020, "B", 2, "g")], key + ", source_file string")
    rows = [("f1", 1, 5.0, "x"), ("f1", 2, 1.0, None), ("f1", 3, 1.0, "y"), ("f2", 3, 1.0, "y"), ("f2", 1, 6.0, None), ("f2", 1, 6.0, "x"),
            ("f2", 1, 6.0, "x"), ("f2", 4, 1.0, "y"), ("f3", 1, 6.0, "x"), ("f3", 1, 6.0, None), ("f3", 3, 1.0, "y "), ("f3", 4, 1.0, "y")]
    tows = spark.createDataFrame(
        [(2020, 2020, "A", 1, f, i, s, d, t) for i, (f, s, d, t) in enumerate(rows)] + [(2020, 2020, "B", 2, "g", 0, 1, 1.0, "x")],
        key + ", source_file string, row_order long, serialnumber long, distance double, area string")
    catches = tows.where("false").withColumn("catchsampleid", F.lit(1))
    levels = {"fishstation": tows, "catchsample": catches, "individual": catches.withColumn("specimenid", F.lit(1))}
    got = snapshot_changes(current_survey_files(mission), levels).collect()
    assert {(r.old_file, r.new_file, r.level, r.serialnumber, r.catchsampleid, r.change, tuple(r.changed_columns)) for r in got} == {
        ("f1", "f2", "fishstation", 1, None, "changed", ("area", "distance")), ("f1", "f2", "fishstation", 2, None, "removed", ()),
        ("f1", "f2", "fishstation", 4, None, "added", ()), ("f2", "f3", "fishstation", 3, None, "changed", ("area",))}
    assert len(got) == 4


def _rows(df):
    return rows_of([r.asDict(recursive=True) for r in df.collect()], df.columns, 9)


def test_written_wide_tables(spark, store, tmp_path):
    """Each year is replaced by itself, with its own species, and vanished years end empty."""
    out = str(tmp_path)
    s = Survey.from_folder(spark, store)
    years = sorted(r[0] for r in s.wide_tows.select("survey_year").distinct().collect())[:2]
    s.__dict__["wide_tows"] = s.wide_tows.where(F.col("survey_year").isin(years))
    pipeline.write_wide_tows(s, out)
    for year in years:
        wide = spark.read.parquet(f"{out}/density_by_species/survey_year={year}")
        matrix = jobs.species_density_matrix(spark, store).where(F.col("survey_year") == year)
        names = [r[0] for r in matrix.select("scientificname").distinct().orderBy("scientificname").collect()]
        assert wide.columns[-len(names):] == unique_labels([n or "no name" for n in names])
        total = wide.select(sum(F.col(f"`{c}`") for c in wide.columns[-len(names):]).alias("t")).agg(F.sum("t")).first()[0]
        assert total == pytest.approx(matrix.agg(F.sum("density")).first()[0])
    kept = _rows(spark.read.parquet(f"{out}/biomass_by_group/survey_year={years[0]}"))
    s.__dict__["wide_tows"] = s.wide_tows.where(F.col("survey_year") == years[1])
    pipeline.write_wide_tows(s, out, [years[1]])
    assert _rows(spark.read.parquet(f"{out}/biomass_by_group/survey_year={years[0]}")) == kept
    pipeline.write_wide_tows(s, out)
    assert spark.read.parquet(f"{out}/biomass_by_group/survey_year={years[0]}").count() == 0
    assert sorted(os.listdir(out)) == sorted(pipeline.WIDE_TABLES)


def test_a_year_of_wide_tows_is_read_from_its_own_folder(spark, store):
    rows = Survey.from_folder(spark, store).wide_tows
    year = rows.agg(F.max("survey_year")).first()[0]
    files = rows.where(F.col("survey_year") == year).select(F.input_file_name()).distinct().collect()
    assert files and all(f"/survey_year={year}/" in f[0] for f in files)
