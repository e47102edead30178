"""Rule tables read from delimited text files: exact round trips and odd lines."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from frames import rows_of
from trawlspark.sources.rule_files import read_code_fixes, read_coverage, read_manifest
from trawlspark.sources.tables import SurveyTables


def _cell(v) -> str:
    if v is None:
        return ""
    if isinstance(v, float):
        return repr(int(v)) if v.is_integer() else repr(v)
    return str(v)


def _rows(df, cols):
    return rows_of([r.asDict() for r in df.collect()], cols, 12)


def test_code_fixes_round_trip(spark, store, tmp_path):
    table = SurveyTables.from_folder(spark, store).code_fix
    rows = sorted(table.collect(), key=lambda r: r["rule_order"])
    buf = io.StringIO()
    buf.write("tsn, aphia, norsknavn, newtsn, newcm\n")
    for r in rows:
        cells = [_cell(r[c]) for c in ("tsn", "aphia", "norsknavn", "newtsn", "newcm")]
        quoted = ['"' + c.replace('"', '""') + '"' if ("," in c or '"' in c) else c for c in cells]
        buf.write(", ".join(quoted) + "\n")
    path = tmp_path / "fixes.csv"
    path.write_text(buf.getvalue(), encoding="utf-8")
    got = read_code_fixes(spark, str(path))
    cols = ["tsn", "aphia", "norsknavn", "newtsn", "newcm", "rule_order"]
    want = [dict(zip(cols, [r["tsn"], r["aphia"], r["norsknavn"], r["newtsn"], r["newcm"], i + 1]))
            for i, r in enumerate(rows)]
    assert _rows(got, cols) == rows_of(want, cols, 12)


def test_code_fixes_odd_lines(spark, tmp_path):
    # Made-up rules: a quoted name holding a comma after a space, empty fields,
    # Windows line ends and a blank last line.
    text = ('tsn, aphia, norsknavn, newtsn, newcm\r\n'
            '111, 222,,,\r\n'
            '333, 444, "sild, stor", 555, sild\r\n'
            '\r\n')
    path = tmp_path / "fixes.csv"
    path.write_text(text, encoding="utf-8")
    got = sorted(read_code_fixes(spark, str(path)).collect(), key=lambda r: r["rule_order"])
    assert [tuple(r) for r in got] == [("111", "222", None, None, None, 1),
                                       ("333", "444", "sild, stor", "555", "sild", 2)]


def test_coverage_round_trip(spark, store, tmp_path):
    table = SurveyTables.from_folder(spark, store).stratum_area
    years = [c for c in table.columns if c.startswith("area_")]
    lines = [";".join(["stratum", "full_area"] + [c[len("area_"):] for c in years])]
    for r in table.collect():
        lines.append(";".join([r["stratum"], _cell(r["full_area"])] + [_cell(r[c]) for c in years]))
    path = tmp_path / "coverage.csv"
    path.write_text("﻿" + "\n".join(lines) + "\n", encoding="utf-8")
    got = read_coverage(spark, str(path))
    assert got.columns == table.columns
    assert _rows(got, table.columns) == _rows(table.select(
        "stratum", *[F.col(c).cast("double") for c in table.columns[1:]]), table.columns)


def test_manifest_round_trip(spark, store, tmp_path):
    table = SurveyTables.from_folder(spark, store).cruise_manifest
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["year", "cruise number", "vessel", "snapshot"])
    for r in table.collect():
        w.writerow([r["survey_year"], r["cruise"], r["ship"], "" if r["snapshot"] is None else r["snapshot"]])
    path = tmp_path / "manifest.csv"
    path.write_text(buf.getvalue(), encoding="utf-8")
    cols = ["survey_year", "cruise", "ship", "snapshot"]
    assert _rows(read_manifest(spark, str(path)), cols) == _rows(table.select(*cols), cols)


def test_strata_geojson_round_trip(spark, store, tmp_path):
    import json
    table = SurveyTables.from_folder(spark, store).stratum_vertex
    polys: dict = {}
    for r in sorted(table.collect(), key=lambda r: (r["polygon_order"], r["ring"], r["vertex"])):
        p = polys.setdefault(r["polygon_order"], {"name": r["stratum"], "rings": {}})
        p["rings"].setdefault(r["ring"], []).append([r["x"], r["y"]])
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"stratum": p["name"], "id": k},
         "geometry": {"type": "Polygon", "coordinates": [p["rings"][i] for i in sorted(p["rings"])]}}
        for k, p in sorted(polys.items())]}
    path = tmp_path / "strata.geojson"
    path.write_text(json.dumps(doc), encoding="utf-8")
    from trawlspark.sources.rule_files import read_strata_geojson
    got = read_strata_geojson(spark, str(path))
    cols = ["polygon_order", "stratum", "ring", "vertex", "x", "y"]
    assert sorted(polys) == list(range(1, len(polys) + 1))
    assert _rows(got, cols) == _rows(table.select(*cols), cols)


def test_strata_geojson_multipolygon(spark, tmp_path):
    import json
    from trawlspark.sources.rule_files import read_strata_geojson
    # Made-up layer: a square with a hole, then a two-part polygon named by a number.
    square = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 1]]]
    parts = [[[[10, 0], [11, 0], [11, 1], [10, 0]]], [[[20, 0], [21, 0], [21, 1], [20, 0]]]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"name": "Holed"},
         "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"name": 7},
         "geometry": {"type": "MultiPolygon", "coordinates": parts}}]}
    path = tmp_path / "strata.geojson"
    path.write_text(json.dumps(doc), encoding="utf-8")
    rows = read_strata_geojson(spark, str(path), name_property="name").collect()
    summary = sorted({(r["polygon_order"], r["stratum"], r["ring"]) for r in rows})
    assert summary == [(1, "Holed", 0), (1, "Holed", 1), (2, "7", 0), (2, "7", 1)]
    assert len(rows) == 5 + 4 + 4 + 4
    first_part = sorted((r["vertex"], r["x"], r["y"]) for r in rows if r["polygon_order"] == 2 and r["ring"] == 0)
    assert first_part == [(0, 10.0, 0.0), (1, 11.0, 0.0), (2, 11.0, 1.0), (3, 10.0, 0.0)]
