"""Readers for rule and geometry tables kept as text files.

Code corrections, surveyed areas and the cruise manifest are usually kept
as small delimited files beside the survey, and stratum polygons may come
as GeoJSON.  These readers give them the layout of the store tables, so
they can replace those tables::

    tables = SurveyTables.from_folder(spark, store).with_tables(
        code_fix=read_code_fixes(spark, "aphiafix.csv"),
        stratum_area=read_coverage(spark, "area-coverage.csv"),
        cruise_manifest=read_manifest(spark, "manifest.csv"),
        stratum_vertex=read_strata_geojson(spark, "strata.geojson"))
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CODE_FIX_SCHEMA = "tsn string, aphia string, norsknavn string, newtsn string, newcm string"
_YEAR = re.compile(r"^\d{4}$")


def read_code_fixes(spark: SparkSession, path: str) -> DataFrame:
    """Correction rules of one comma-separated file with a header line.

    Columns are ``tsn, aphia, norsknavn, newtsn, newcm``, all read as text;
    spaces after a separator are ignored (so a quoted name may follow one)
    and an empty field is null.  ``rule_order`` is the line's position in
    the file, the first rule being 1, because later rules win.
    """
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line"))
    rules = lines.where((F.col("pos") > 0) & (F.trim(F.col("line")) != ""))
    options = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    parsed = rules.select(F.col("pos").cast("int").alias("rule_order"),
                          F.from_csv(F.col("line"), CODE_FIX_SCHEMA, options).alias("r"))
    return parsed.select("r.*", "rule_order")


def read_coverage(spark: SparkSession, path: str) -> DataFrame:
    """The stratum by year area matrix of a semicolon-separated file.

    The header holds ``stratum``, ``full_area`` and one column per year; year
    columns become ``area_<year>`` doubles, an empty cell a null area.
    """
    raw = spark.read.options(sep=";", header="true", inferSchema="false").csv(path)
    names = [c.lstrip("﻿").strip() for c in raw.columns]
    cols = []
    for src, name in zip(raw.columns, names):
        if _YEAR.match(name):
            cols.append(F.col(f"`{src}`").cast("double").alias(f"area_{name}"))
        elif name == "full_area":
            cols.append(F.col(f"`{src}`").cast("double").alias("full_area"))
        else:
            cols.append(F.col(f"`{src}`").alias(name))
    return raw.select(*cols)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Cruises to analyse from a comma-separated file with a header line.

    The first three columns are the survey year, the cruise number and the
    ship, whatever their headings; an optional fourth column pins a snapshot.
    """
    raw = spark.read.options(header="true", inferSchema="false").csv(path)
    c = [f"`{name}`" for name in raw.columns]
    snapshot = F.col(c[3]) if len(c) > 3 else F.lit(None).cast("string")
    return raw.select(F.col(c[0]).cast("int").alias("survey_year"), F.col(c[1]).alias("cruise"),
                      F.col(c[2]).alias("ship"), snapshot.alias("snapshot"))


_FEATURES = ("features array<struct<properties: map<string, string>, "
             "geometry: struct<type: string, coordinates: string>>>")


def read_strata_geojson(spark: SparkSession, path: str, name_property: str = "stratum") -> DataFrame:
    """Stratum polygons of GeoJSON feature collections as a vertex table.

    Each ``Polygon`` or ``MultiPolygon`` feature is one polygon, numbered
    from 1 in file order (``polygon_order``) and named by its
    ``name_property``.  Rings keep their order (0 is the outer ring; the rings
    of a multi-polygon's parts follow one another) and vertices their order,
    closing vertex included.  Coordinates are taken as projected x and y.
    """
    doc = spark.read.text(path, wholetext=True)
    feats = doc.select(F.posexplode(F.from_json("value", _FEATURES)["features"]).alias("_fp", "f"))
    geom = F.col("f.geometry")
    rings = (F.when(geom["type"] == "Polygon",
                    F.from_json(geom["coordinates"], "array<array<array<double>>>"))
              .when(geom["type"] == "MultiPolygon",
                    F.flatten(F.from_json(geom["coordinates"], "array<array<array<array<double>>>>"))))
    polys = feats.select((F.col("_fp") + 1).cast("int").alias("polygon_order"),
                         F.col("f.properties")[name_property].alias("stratum"),
                         F.posexplode(rings).alias("ring", "_pts"))
    pts = polys.select("polygon_order", "stratum", F.col("ring").cast("int").alias("ring"),
                       F.posexplode("_pts").alias("vertex", "_p"))
    return pts.select("polygon_order", "stratum", "ring", F.col("vertex").cast("int").alias("vertex"),
                      F.col("_p")[0].alias("x"), F.col("_p")[1].alias("y"))
