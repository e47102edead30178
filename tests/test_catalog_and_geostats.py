"""Catalogue parsing, snapshot choice, variograms and kriging on small made-up inputs."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from trawlspark.sources import catalog as CT

# Made-up catalogue answers in two XML namespace styles.
CRUISE_XML = ('<?xml version="1.0"?><list xmlns="http://example.org/c"><row>'
              '<element name="cruisenr">1</element><element name="path">P/1</element></row></list>')
SNAP_XML = ('<?xml version="1.0"?><c:list xmlns:c="http://example.org/c"><c:row>'
            '<c:element name="snapshot time">latest</c:element>'
            '<c:element name="snapshot time">2022-07-21T23.59.59.000Z</c:element>'
            '<c:element name="snapshot time">2022-07-21T08.33.31.000Z</c:element>'
            '<c:element name="snapshot time">2021-05-18T21.39.00.000Z</c:element></c:row></c:list>')


def test_parse_catalog_elements():
    got = CT.parse_catalog_elements(SNAP_XML)
    assert [g["value"] for g in got][:2] == ["latest", "2022-07-21T23.59.59.000Z"]
    assert CT.parse_catalog_elements(CRUISE_XML) == [{"element_name": "path", "value": "P/1"}]
    assert CT.parse_catalog_elements("<not xml") == []


def test_latest_snapshot_same_day_keeps_first_listed(spark):
    responses = spark.createDataFrame(
        [("1", "Skip", "cruise", CRUISE_XML), ("1", "Skip", "snapshots", SNAP_XML),
         ("1", "Skip", "snapshots", SNAP_XML)], "cruise string, ship string, kind string, xml string")
    snaps = CT.catalog_snapshots(responses)
    assert snaps.count() == 5
    manifest = spark.createDataFrame(
        [(2020, "1", "Skip (123)", None), (2020, "1", "Skip (123)", "PIN"), (2020, "2", "Other", None)],
        "survey_year int, cruise string, ship string, snapshot string")
    got = {(r["cruise"], r["pinned"]): r for r in CT.latest_snapshot(manifest, snaps).collect()}
    assert got[("1", None)]["chosen"] == "2022-07-21T23.59.59.000Z"
    assert got[("1", "PIN")]["chosen"] == "PIN"
    assert got[("2", None)]["found"] is False and got[("2", None)]["chosen"] is None


def _brute_variogram(pts, cutoff):
    edges = [cutoff * p / 100 for p in [0, 2, 4, 6, 9, 12, 15, 25, 35, 50, 65, 80, 100]]
    acc = {}
    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            h = math.dist(pts[i][:2], pts[j][:2])
            for k in range(1, len(edges)):
                if edges[k - 1] < h <= edges[k]:
                    n, sh, ss = acc.get(k, (0, 0.0, 0.0))
                    acc[k] = (n + 1, sh + h, ss + (pts[i][2] - pts[j][2]) ** 2)
    return {k: (n, sh / n, ss / (2 * n)) for k, (n, sh, ss) in acc.items()}
