"""Cruise manifest and stored catalogue answers: which snapshot file to read.

Catalogue answers are small XML documents kept in a table.  They are parsed
in Arrow batches by a pandas UDF (the only per-document Python here), then
everything else is DataFrame work: normalising ship names, choosing the
snapshot and checking which files arrived.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawlspark.functions.columns import normalize_ship_name, snapshot_filename
from trawlspark.session import ship_package

CATALOG_ELEMENT_NAMES = ("path", "snapshot time")

_ELEMENTS = T.ArrayType(T.StructType([
    T.StructField("element_name", T.StringType()),
    T.StructField("value", T.StringType()),
]))


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def parse_catalog_elements(xml_text: str | None, names=CATALOG_ELEMENT_NAMES) -> list[dict]:
    """``element`` nodes of a catalogue answer whose ``name`` attribute is wanted.

    Namespaces are ignored; results are in document order.
    """
    if xml_text is None:
        return []
    try:
        root = ET.fromstring(xml_text.encode("utf-8") if isinstance(xml_text, str) else xml_text)
    except ET.ParseError:
        return []
    out = []
    for el in root.iter():
        if _local(el.tag) != "element":
            continue
        name = None
        for k, v in el.attrib.items():
            if _local(k) == "name":
                name = v
                break
        if name in names:
            out.append({"element_name": name, "value": "".join(el.itertext())})
    return out


@F.pandas_udf(_ELEMENTS)
def _catalog_elements(xml: pd.Series) -> pd.Series:
    return xml.map(parse_catalog_elements)


def normalized_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest rows with the ship name as the catalogue spells it."""
    return manifest.select("survey_year", "cruise", "ship",
                           normalize_ship_name(F.col("ship")).alias("ship_name"), "snapshot")


def catalog_snapshots(responses: DataFrame) -> DataFrame:
    """Cruise paths and listed snapshot times from stored catalogue answers."""
    ship_package(responses.sparkSession)
    answers = responses.select("cruise", "ship", "kind", "xml").distinct()
    parsed = answers.select("cruise", "ship", "kind",
                            F.posexplode(_catalog_elements("xml")).alias("position", "e"))
    return parsed.select("cruise", "ship", "kind", "e.element_name", "e.value",
                         F.col("position").cast("int").alias("position"))


def latest_snapshot(manifest: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The snapshot to read per manifest cruise: the pinned one, else the newest by date.

    Snapshot times are compared by their date (first ten characters) only;
    among several on the newest date the first listed wins, and of those that
    stored answers list at the same place, the latest.
    """
    m = normalized_manifest(manifest).select(
        "survey_year", "cruise", "ship_name", F.col("snapshot").alias("pinned")).distinct()
    paths = snapshots.where(F.col("element_name") == "path").groupBy("cruise", "ship") \
        .agg(F.min_by("value", F.struct("position", "value")).alias("path"))
    times = snapshots.where((F.col("element_name") == "snapshot time") & (F.col("value") != "latest"))
    newest = times.groupBy("cruise", "ship").agg(
        F.max_by("value", F.struct(F.substring("value", 1, 10).alias("d"),
                                   (-F.col("position")).alias("p"), "value")).alias("newest"))
    cat = paths.join(newest, ["cruise", "ship"], "left").withColumnRenamed("ship", "ship_name")
    j = m.join(cat, ["cruise", "ship_name"], "left")
    found = F.col("path").isNotNull()
    return j.select("survey_year", "cruise", "ship_name", "pinned",
                    found.alias("found"), "path",
                    F.when(found, F.coalesce("pinned", "newest")).alias("chosen"))


def snapshot_download_plan(latest: DataFrame, mission: DataFrame) -> DataFrame:
    """File name per manifest cruise and whether that file is among the stored survey files."""
    fname = snapshot_filename(F.col("cruise"), F.col("ship_name"), F.col("chosen"), F.col("found"))
    plan = latest.withColumn("filename", fname).withColumn(
        "_path", F.concat(F.col("survey_year").cast("string"), F.lit("/input/biotic/"), F.col("filename")))
    files = mission.select(F.col("source_file").alias("_path")).distinct().withColumn("_present", F.lit(True))
    j = plan.join(files, "_path", "left")
    status = F.col("found") & F.col("chosen").isNotNull() & F.col("_present").isNotNull()
    return j.select("survey_year", "cruise", "ship_name", "pinned", "chosen", "filename",
                    F.coalesce(status, F.lit(False)).alias("status"))
