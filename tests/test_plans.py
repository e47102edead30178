"""Physical plans of the report jobs.

No job may pair two tables without a key, Python may run only where the work
cannot be written as Spark expressions (parsing catalogue XML, geostatistics),
and scans must receive the jobs' filters and column lists.
"""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from trawlspark.operators import groups as G
from trawlspark.operators import lengths as L
from trawlspark.plans import jobs
from trawlspark.plans.survey import Survey

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_")
              and list(inspect.signature(fn).parameters) == ["spark", "store"])

# Jobs whose plans may evaluate Python: catalogue answers are XML documents,
# and variograms, fits and kriging work on per-group numeric arrays.
PYTHON_JOBS = {"catalog_snapshots", "latest_snapshot", "snapshot_download_plan",
               "empirical_variogram", "fitted_variograms", "kriged_density_grid",
               "kriging_cross_validation"}
PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
          "FlatMapCoGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_report_is_checked():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("name", JOBS)
def test_no_pairing_and_python_only_where_needed(spark, store, name):
    plan = _plan(getattr(jobs, name)(spark, store))
    assert not [p for p in PAIRING if p in plan], plan
    if name not in PYTHON_JOBS:
        assert not [p for p in PYTHON if p in plan], plan
    assert "BatchEvalPython" not in plan


def test_year_filter_and_columns_reach_the_scan(spark, store):
    survey = Survey.from_folder(spark, store, year=2011, staged=False)
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = survey.length_summary._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    individual = [s for s in scans if "individual.parquet" in s]
    assert individual, plan
    for s in individual:
        assert "survey_year" in s.split("PushedFilters:")[1].split("]")[0]
        schema = s.split("ReadSchema:")[1]
        assert "length:double" in schema
        assert "individualweight" not in schema and "individualvolume" not in schema


def test_broadcast_only_within_the_size_bounds(spark):
    from trawlspark.operators.dimensions import checked_broadcast
    rules = spark.createDataFrame([(i, f"rule {i}") for i in range(5)], "k int, v string")
    facts = spark.range(20).select((F.col("id") % 7).cast("int").alias("k"))

    def hinted(df):
        return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    small = checked_broadcast(rules)
    by_rows = checked_broadcast(rules, max_rows=4)
    by_bytes = checked_broadcast(rules, max_bytes=10)
    assert hinted(small) and not hinted(by_rows) and not hinted(by_bytes)
    want = sorted(facts.join(rules, "k", "left").collect())
    for side in (small, by_rows, by_bytes):
        assert sorted(facts.join(side, "k", "left").collect()) == want


def test_length_classes_become_columns_where_the_tows_lie(spark, store):
    s = Survey.from_folder(spark, store)
    assert "Exchange" not in _plan(L.length_class_matrix(s.tow_lengths, s.length_class_order))


def test_corrected_density_is_worked_out_where_the_tows_lie(spark, store):
    assert "Exchange" not in _plan(Survey.from_folder(spark, store).corrected_density)


def test_zeros_of_species_a_tow_lacks_are_never_sorted(spark, store):
    density = Survey.from_folder(spark, store).density
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(G.species_density_matrix(density))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_only_tows_with_fish_are_joined_for_the_centres(spark, store):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(Survey.from_folder(spark, store).distribution_shift)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "Not(EqualTo(density,0.0))" in plan


def test_zeros_of_groups_a_tow_lacks_are_never_shuffled(spark, store):
    s = Survey.from_folder(spark, store)
    plan = _plan(G.tow_group_totals(s.density, s.assigned, s.groups))
    assert -1 < plan.index("Generate") < plan.index("Exchange")


def test_length_classes_are_looked_up_once_for_all_measures(spark):
    """Measures take their values by place, absent classes being 0, and not from a map searched for every column."""
    tow = {c: None for c in L.SUMMARY_TOW_KEY} | {"survey_year": 2020, "aphia": "1"}
    schema = ", ".join(f"{c} {'int' if c == 'survey_year' else 'string'}" for c in tow)
    measures = ", ".join(f"{m} double" for m in L.LENGTH_MEASURES)
    rows = [(*tow.values(), [(5.25, "50 - 54 mm", 2.0, None, 4.0, 1.0, 1.0), (None, None, 3.0, 0.5, 0.0, 1.0, 1.0)]),
            (*tow.values(), [(0.75, "5 - 9 mm", 1.0, 0.1, 1.0, 1.0, 1.0)]), (*tow.values(), [])]
    tows = spark.createDataFrame(rows, f"{schema}, classes array<struct<lgr double, lengthgroup string, {measures}>>")
    order = spark.createDataFrame([(5.25, "50 - 54 mm"), (0.75, "5 - 9 mm")], "lgr double, lengthgroup string")
    wide = L.length_class_matrix(tows, order)
    assert wide.columns[-4:] == ["measure", "5 - 9 mm", "50 - 54 mm", "no length"]
    assert wide.count() == 3 * len(L.LENGTH_MEASURES)
    found = {m: sorted((tuple(r)[-3:] for r in wide.where(F.col("measure") == m).collect()), key=str) for m in ("n", "proportion")}
    assert found == {"n": [(0.0, 0.0, 0.0), (0.0, 2.0, 3.0), (1.0, 0.0, 0.0)],
                     "proportion": [(0.0, 0.0, 0.0), (0.0, None, 0.5), (0.1, 0.0, 0.0)]}
    assert "map_from_entries" not in _plan(wide)
