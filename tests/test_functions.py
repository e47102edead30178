"""Scalar formulas against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from trawlspark.functions.columns import (
    capture_efficiency,
    decade_class,
    depth_layers,
    length_class,
    length_label,
    normalize_ship_name,
    swept_area_density,
)
from trawlspark.functions.projection import AlbersProjection


def _eval(spark, expr, values, schema):
    df = spark.createDataFrame([(v,) if not isinstance(v, tuple) else v for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_depth_layers(spark):
    got = _eval(spark, depth_layers("d"), [15.0, 60.0, 179.0, 180.0, 9019.0, 9000.0, 9015.0, None],
                "d double")
    assert got == [0, 3, 8, 9, 7, None, None, None]


def test_swept_area_density(spark):
    rows = [(100, 1.5, 3), (10, 1.0, 0), (10, 0.0, 2), (None, 1.0, 2), (10, 1.0, None), (10, 0.0, 0)]
    got = _eval(spark, swept_area_density("m", "d", "l"), rows, "m long, d double, l int")
    assert got[0] == pytest.approx(18520.0)
    assert got[1] == 0.0
    assert got[2:] == [None, None, None, None]


def test_length_class_and_label(spark):
    got = _eval(spark, length_class("x"), [0.140, 0.145, 0.146, 0.026, None], "x double")
    assert got == [14.25, 14.25, 14.75, 2.75, None]
    labels = _eval(spark, length_label("g"), [2.75, 9.75, 10.25, None], "g double")
    assert labels == ["25 - 29 mm", "95 - 99 mm", "100 - 104 mm", None]


@pytest.mark.parametrize("aphia,lgr,expected", [
    ("126436", 2.75, 10.0), ("126436", 3.25, 9.107785), ("126436", 14.25, 1.087552),
    ("126436", 14.75, 1.0), ("126436", None, 1.0),
    ("126417", 3.75, 30.0), ("126417", 4.25, 27.810255), ("126417", 9.75, 1.021789),
    ("293567", 4.25, 1.0),
    ("126735", 4.25, 3.517400), ("126735", 11.25, 1.079094), ("126735", 11.75, 1.0),
    (None, 4.25, 1.0),
])
def test_capture_efficiency(spark, aphia, lgr, expected):
    got = _eval(spark, capture_efficiency("a", "g"), [(aphia, lgr)], "a string, g double")
    assert got[0] == pytest.approx(expected, abs=5e-7)


def test_ship_names_and_decades(spark):
    names = _eval(spark, normalize_ship_name("s"),
                  ["G.O. Sars (4174)", "Kvitfjell  (7702)", "Polarlys", "A (1) B (22)"], "s string")
    assert names == ["G.O.Sars", "Kvitfjell", "Polarlys", "A B"]
    dec = _eval(spark, decade_class("v"), [5.0, 100.0, 999.9, 1e4, 2e5, 1e6, None], "v double")
    assert dec == [0, 1, 1, 3, 4, 5, None]


def test_projection_reproduces_published_extent(spark):
    p = AlbersProjection(6378388.0, 297.0, 75.0, 30.0, 70.0, 80.0)
    n, c, rho0 = p.constants()
    assert n == pytest.approx(0.9622546032798616, rel=1e-12)
    assert c == pytest.approx(1.9211128755555316, rel=1e-12)
    assert rho0 == pytest.approx(1714638.648166, abs=1e-3)
    cases = [((-8.672573, 82.414769), (-535958.763226, 1008868.070662)),
             ((90.983342, 78.185110), (1159944.882116, 1008868.070662)),
             ((55.373355, 65.211916), (1159944.882116, -840592.881479)),
             ((30.0, 75.0), (0.0, 0.0)),
             ((20.0, 72.0), (-342750.533, -306985.947))]
    for (lon, lat), (x, y) in cases:
        gx, gy = p.project(lon, lat)
        assert abs(gx - x) < 0.2 and abs(gy - y) < 0.2
    xs, ys = p.columns("lon", "lat")
    row = spark.createDataFrame([(20.0, 72.0)], "lon double, lat double").select(xs, ys).first()
    assert abs(row[0] + 342750.533) < 0.2 and abs(row[1] + 306985.947) < 0.2
    assert not math.isnan(row[0])


def test_unlisted_depth_code_and_null_count_order(spark):
    df = spark.createDataFrame([(None, 9003.0), (2, 9003.0)], "c int, d double")
    got = [r[0] for r in df.select(F.coalesce("c", depth_layers("d"))).collect()]
    assert got == [3, 2]
