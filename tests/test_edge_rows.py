"""Rows at the edges of the survey rules, with results worked out by hand.

All rows are made up for the tests.
"""

import pytest

from trawlspark.defaults import TOW_KEY
from trawlspark.operators import catches as C
from trawlspark.operators import lengths as L
from trawlspark.operators import spatial as S
from trawlspark.operators import taxonomy as T

TOW = "survey_year int, startyear int, platform string, missionnumber int, serialnumber long"


def _square(order, name, ring, x0, y0, x1, y1):
    corners = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [(order, name, ring, v, float(x), float(y)) for v, (x, y) in enumerate(corners)]


def test_points_in_a_hole_and_on_shared_edges(spark):
    vertices = spark.createDataFrame(
        _square(1, "west", 0, 0, 0, 10, 10) + _square(1, "west", 1, 4, 4, 6, 6) + _square(2, "east", 0, 10, 0, 20, 10),
        "polygon_order int, stratum string, ring int, vertex int, x double, y double")
    points = spark.createDataFrame(
        [("inside", 2.0, 2.0), ("hole", 5.0, 5.0), ("hole border", 4.0, 5.0), ("shared edge", 10.0, 5.0),
         ("east", 15.0, 5.0), ("outside", 15.0, 11.0), ("no position", None, None)], "name string, x double, y double")
    found = {r["name"]: r["stratum"] for r in S.StrataIndex(vertices).assign(points).collect()}
    assert found == {"inside": "west", "hole": None, "hole border": "west", "shared edge": "west", "east": "east",
                     "outside": None, "no position": None}


def test_unknown_layers_go_only_in_checked_years(spark):
    rows = spark.createDataFrame([(2019, 1, None), (2019, 2, 8), (2020, 3, None), (2020, 4, 9), (2020, 5, 8)],
                                 "survey_year int, serialnumber long, layers int")
    found = {r["serialnumber"]: r["reject_reason"] for r in C.depth_layer_flags(rows, limit=8).collect()}
    assert found == {1: None, 2: None, 3: "null layers", 4: "over 8", 5: None}


def test_a_code_correction_can_set_null(spark):
    rules = T.code_fix_rules(spark.createDataFrame(
        [("A", "1", None, None, None, 1), ("A", None, None, None, None, 2), ("B", "7", "sild", "A", "lodde", 3)],
        "tsn string, aphia string, norsknavn string, newtsn string, newcm string, rule_order int"))
    catches = spark.createDataFrame([(1, "A", "5", "torsk"), (2, "B", "5", "sild"), (3, "B", "5", "torsk")],
                                    "id int, catchcategory string, aphia string, commonname string")
    found = {r["id"]: tuple(r)[1:] for r in T.recode_catches(catches, rules.where("kind = 'code_name'")).collect()}
    assert found == {1: ("A", "5", "torsk"), 2: ("A", "7", "lodde"), 3: ("B", "5", "torsk")}
    last = rules.where("kind = 'code'").first()
    found = {r["id"]: tuple(r)[1:] for r in T.recode_catches(catches, rules).collect()}
    assert found[1] == ("A", last["aphia"], "torsk") and found[2] == ("A", last["aphia"], "lodde")
    assert found[3] == ("B", "5", "torsk")
    alone = T.code_fix_rules(spark.createDataFrame(
        [("A", None, None, None, None, 1)],
        "tsn string, aphia string, norsknavn string, newtsn string, newcm string, rule_order int"))
    assert {r["id"]: r["aphia"] for r in T.recode_catches(catches, alone).collect()} == {1: None, 2: "5", 3: "5"}


def test_one_haul_with_nearly_all_fish(spark):
    tow = (2020, 2020, "1000", 1, 7)
    parts = spark.createDataFrame([(*tow, 1, 1, "a"), (*tow, 2, 1, "a"), (*tow, 3, 3, "b")],
                                  f"{TOW}, original_catchsampleid int, catchsampleid int, aphia string")
    fish = [(1, 0.10)] * 1000 + [(2, 0.30), (3, 0.20), (3, None), (9, 0.50)]
    fish = spark.createDataFrame([(*tow, part, length) for part, length in fish],
                                 f"{TOW}, catchsampleid int, length double")
    assert set(TOW_KEY) <= set(fish.columns)
    counts = L.length_counts(fish, parts)
    by_class = {(r["original_catchsampleid"], r["lgr"]): r["n"] for r in counts.collect()}
    assert by_class == {(1, 10.25): 1000, (2, 30.25): 1, (3, 20.25): 1, (3, None): 1}
    stats = {r["aphia"]: r for r in L.length_stats(counts, ["survey_year", "aphia"]).collect()}
    assert stats["a"]["n_fish"] == 1001 and stats["a"]["sum_keff"] == 1001
    assert stats["a"]["avg_length"] == pytest.approx(100.3 / 1001)
    assert (stats["a"]["min_length"], stats["a"]["max_length"]) == (0.10, 0.30)
    assert stats["b"]["n_fish"] == 2
    assert stats["b"]["avg_length"] is None and stats["b"]["min_length"] is None and stats["b"]["max_length"] is None


def test_parts_of_one_catch_share_their_length_classes(spark):
    tow = (2020, 2020, "1000", 1, 7)
    kinds = {"platformname": "string", "station": "int", "stratum": "string", "stationstartdate": "date",
             "stationstarttime": "string", "stationstopdate": "date", "stationstoptime": "string", "lat": "double",
             "lon": "double", "distance": "double", "layers": "int", "aphia": "string", "scientificname": "string",
             "catchcount": "long", "lengthsamplecount": "long"}
    values = ("ship", 1, None, None, None, None, None, 70.0, 30.0, 1.0, 1, "126436", "Gadus morhua", 10, 5)
    parts = spark.createDataFrame([(*tow, part, 1, *values) for part in (1, 2)], ", ".join(
        [TOW, "original_catchsampleid int, catchsampleid int", *(f"{c} {kind}" for c, kind in kinds.items())]))
    fish = spark.createDataFrame([(*tow, part, length) for part, length in
                                  [(1, 0.101), (1, None), (2, 0.103), (2, 0.104), (2, None), (2, 0.3)]],
                                 f"{TOW}, catchsampleid int, length double")
    rows = L.length_class_summary(L.tow_lengths(L.catch_lengths(fish, parts))).collect()
    found = {r["lgr"]: (r["n"], r["min_length"], r["max_length"], r["proportion"]) for r in rows}
    assert len(rows) == 3
    assert found == {10.25: (3, 0.101, 0.104, 0.6), None: (2, None, None, 0.4), 30.25: (1, 0.3, 0.3, 0.2)}
