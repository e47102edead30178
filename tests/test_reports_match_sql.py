"""Every report with reference SQL equals it, on the small store and on the odd rows."""

import pytest

from frames import compare, duck
from trawlspark.plans import jobs, report_sql

REPORTS = sorted(report_sql.all_sql())


@pytest.fixture(scope="module")
def connections(store, odd_store):
    return {store: duck(store), odd_store: duck(odd_store)}


@pytest.mark.parametrize("name", REPORTS)
def test_small_store(spark, store, connections, name):
    ok, msg = compare(getattr(jobs, name)(spark, store), connections[store],
                      report_sql.all_sql()[name])
    assert ok, msg


ODD_REPORTS = ["recoded_catches", "named_catches", "valid_tows", "kept_catches", "merged_catch_parts",
               "depth_layer_rejects", "tow_catch_density", "catch_group_assignment",
               "survey_indices", "survey_indices_with_empty_tows", "length_class_summary",
               "length_frequency", "unresolved_names", "coverage_gaps", "group_alias_overlaps"]


@pytest.mark.parametrize("name", ODD_REPORTS)
def test_odd_rows(spark, odd_store, connections, name):
    ok, msg = compare(getattr(jobs, name)(spark, odd_store), connections[odd_store],
                      report_sql.all_sql()[name])
    assert ok, msg
