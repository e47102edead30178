"""Properties the method must keep whatever the input.

* merging the parts of a split catch conserves every non-null total and
  keeps one row per tow and species;
* results do not depend on the order or the partitioning of the input rows;
* the indices are linear in the surveyed areas;
* length-frequency percentages of a species sum to 100.
"""

from __future__ import annotations

import collections
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import rows_of
from trawlspark.defaults import TOW_KEY
from trawlspark.operators import catches as C
from trawlspark.plans.survey import Survey
from trawlspark.sources.tables import SurveyTables

PART_SCHEMA = ("survey_year int, startyear int, platform string, missionnumber int, "
               "serialnumber long, aphia string, catchsampleid int, row_order long, "
               "commonname string, catchcount long, catchweight double, lengthsamplecount long, "
               "catchvolume double, lengthsampleweight double, lengthsamplevolume double, "
               "specimensamplecount long, agesamplecount long")

_parts = st.lists(
    st.tuples(st.integers(1, 3),                                  # serialnumber
              st.sampled_from(["126436", "126735", None]),          # aphia (null is one species)
              st.integers(0, 50),                                   # row_order
              st.one_of(st.none(), st.integers(0, 1000)),           # catchcount
              st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),  # catchweight
              st.one_of(st.none(), st.integers(0, 50))),            # lengthsamplecount
    min_size=1, max_size=12)


def _strict(values):
    return None if any(v is None for v in values) else sum(values)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=_parts)
def test_merge_conserves_totals(spark, parts):
    rows = [(2020, 2020, "1000", 1, s, a, i, o, f"part {i}", c, w, n, None, None, None, None, None)
            for i, (s, a, o, c, w, n) in enumerate(parts)]
    merged = C.merge_catch_parts(spark.createDataFrame(rows, PART_SCHEMA)).collect()

    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[(r[4], r[5])].append(r)
    assert len(merged) == len(by_key)
    for m in merged:
        members = by_key[(m["serialnumber"], m["aphia"])]
        first = min(members, key=lambda r: (r[7], r[6]))
        assert m["catchsampleid"] == first[6]
        assert m["commonname"] == first[8]
        assert m["catchcount"] == _strict([r[9] for r in members])
        assert m["lengthsamplecount"] == _strict([r[11] for r in members])
        w = _strict([r[10] for r in members])
        assert (m["catchweight"] is None) == (w is None)
        if w is not None:
            assert math.isclose(m["catchweight"], w, rel_tol=1e-12, abs_tol=1e-12)


@pytest.fixture(scope="module")
def plain(spark, store):
    return Survey.from_folder(spark, store)


def _reordered(spark, store, seed: int) -> Survey:
    """The same store with every survey level in random row order over odd partition counts."""
    base = SurveyTables.from_folder(spark, store)
    shuffled = {name: base.table(name).orderBy(F.rand(seed)).repartition(n)
                for name, n in (("mission", 3), ("fishstation", 5), ("catchsample", 7),
                                ("individual", 11))}
    return Survey(base.with_tables(**shuffled))


@pytest.mark.parametrize("report", ["indices", "density", "length_summary", "length_frequency"])
def test_results_ignore_row_order_and_partitioning(spark, store, plain, report):
    shuffled = _reordered(spark, store, seed=7)
    a, b = getattr(plain, report), getattr(shuffled, report)
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols, 9) == \
        rows_of([r.asDict() for r in b.collect()], cols, 9)


def test_indices_linear_in_coverage(spark, store, plain):
    base = SurveyTables.from_folder(spark, store)
    area = base.table("stratum_area")
    scaled_area = area.select(*[(F.col(c) * 3).alias(c) if c.startswith("area_") else F.col(c)
                                for c in area.columns])
    scaled = Survey(base.with_tables(stratum_area=scaled_area))
    key = ["survey_year", "group"]
    a = {tuple(r[k] for k in key): r for r in plain.indices.collect()}
    b = {tuple(r[k] for k in key): r for r in scaled.indices.collect()}
    assert a.keys() == b.keys() and a
    for k, r in a.items():
        for col in ("abundance", "biomass", "biomass_keff"):
            if r[col] is None:
                assert b[k][col] is None
            else:
                assert math.isclose(b[k][col], 3 * r[col], rel_tol=1e-9, abs_tol=1e-12)


def test_length_frequency_percentages_sum_to_100(plain):
    sums = plain.length_frequency.groupBy("survey_year", "scientificname").agg(
        F.sum("frequency").alias("f"), F.sum("percent").alias("p"),
        F.sum("frequency_keff").alias("fk"), F.sum("percent_keff").alias("pk")).collect()
    assert sums
    for r in sums:
        if r["f"]:
            assert math.isclose(r["p"], 100.0, rel_tol=1e-9)
        if r["fk"]:
            assert math.isclose(r["pk"], 100.0, rel_tol=1e-9)
