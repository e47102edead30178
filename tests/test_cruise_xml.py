"""Reading nested cruise XML files into the four survey levels."""

from __future__ import annotations

import re

from trawlspark.sources import cruise_xml
from trawlspark.sources.cruise_xml import cruise_levels, level_records, read_cruise_files

# Made-up cruise files: the second mission of the first file comes first in
# the document, a catch has no fish, and one tow has no catch at all.
FILE_A = """<?xml version="1.0" encoding="utf-8"?>
<missions>
  <mission startyear="2020" platform="4174" missionnumber="2" missiontype="4">
    <platformname>Second ship</platformname><cruise>2020000002</cruise>
    <fishstation serialnumber="20">
      <distance>1.5</distance>
      <catchsample catchsampleid="1"><aphia>126436</aphia><catchcount>3</catchcount>
        <individual specimenid="1"><length>0.31</length></individual>
        <individual specimenid="2"><length>0.42</length></individual>
      </catchsample>
    </fishstation>
  </mission>
  <mission startyear="2020" platform="4174" missionnumber="1" missiontype="4">
    <platformname>First ship</platformname><cruise>2020000001</cruise>
    <fishstation serialnumber="10">
      <distance>1.0</distance>
      <catchsample catchsampleid="1"><aphia>126417</aphia>
        <individual specimenid="1"><length>0.25</length></individual>
      </catchsample>
      <catchsample catchsampleid="2"><aphia>126735</aphia></catchsample>
      <catchsample catchsampleid="3"><aphia>126436</aphia>
        <individual specimenid="1"><length>0.5</length></individual>
        <individual specimenid="2"/>
      </catchsample>
    </fishstation>
    <fishstation serialnumber="11"><distance>2.0</distance></fishstation>
  </mission>
</missions>
"""
FILE_B = """<?xml version="1.0" encoding="utf-8"?>
<missions>
  <mission startyear="2021" platform="1019" missionnumber="1" missiontype="4">
    <platformname>Third ship</platformname><cruise>2021000001</cruise>
    <fishstation serialnumber="5"><catchsample catchsampleid="7"><aphia>126436</aphia>
      <individual specimenid="9"><length>0.61</length></individual>
    </catchsample></fishstation>
  </mission>
</missions>
"""
NAME_A = "biotic_cruiseNumber_2020000001_First ship_2021-01-01T00.00.00.000Z.xml"
NAME_B = "biotic_cruiseNumber_2021000001_Third ship_2022-01-01T00.00.00.000Z.xml"


def test_levels_keys_and_record_positions(spark, tmp_path):
    for year, name, text in [(2020, NAME_A, FILE_A), (2021, NAME_B, FILE_B)]:
        folder = tmp_path / str(year) / "input" / "biotic"
        folder.mkdir(parents=True)
        (folder / name).write_text(text, encoding="utf-8")
    levels = read_cruise_files(spark, str(tmp_path))
    a = f"2020/input/biotic/{NAME_A}"

    missions = {(r["source_file"], r["missionnumber"]): r for r in levels["mission"].collect()}
    assert {k: (v["row_order"], v["cruise"], v["survey_year"]) for k, v in missions.items()} == {
        (a, 2): (0, "2020000002", 2020), (a, 1): (1, "2020000001", 2020),
        (f"2021/input/biotic/{NAME_B}", 1): (0, "2021000001", 2021)}

    tows = {(r["missionnumber"], r["serialnumber"]): r["row_order"]
            for r in levels["fishstation"].collect() if r["source_file"] == a}
    assert tows == {(2, 20): 0, (1, 10): 1, (1, 11): 2}

    catches = {(r["missionnumber"], r["serialnumber"], r["catchsampleid"]): r["row_order"]
               for r in levels["catchsample"].collect() if r["source_file"] == a}
    assert catches == {(2, 20, 1): 0, (1, 10, 1): 1, (1, 10, 2): 2, (1, 10, 3): 3}

    fish = sorted((r["source_file"] == a, r["row_order"], r["missionnumber"], r["serialnumber"],
                   r["catchsampleid"], r["specimenid"], r["length"])
                  for r in levels["individual"].collect())
    assert fish == [
        (False, 0, 1, 5, 7, 9, 0.61),
        (True, 0, 2, 20, 1, 1, 0.31), (True, 1, 2, 20, 1, 2, 0.42),
        (True, 2, 1, 10, 1, 1, 0.25), (True, 3, 1, 10, 3, 1, 0.5), (True, 4, 1, 10, 3, 2, None)]


def test_stored_files_keep_every_record(spark, store):
    files = spark.read.parquet(f"{store}/cruise_files.parquet")
    levels = cruise_levels(files)
    text = " ".join(r.xml for r in files.collect())
    for name, df in levels.items():
        assert df.count() == len(re.findall(f"<{name}[ >]", text))
        assert df.select("source_file", "row_order").distinct().count() == df.count()
    assert level_records(levels).where("survey_year is null or platform is null").count() == 0


def test_one_file_is_read_and_numbered_in_parts(spark, store, tmp_path, monkeypatch):
    files = spark.read.parquet(f"{store}/cruise_files.parquet")
    for r in files.collect():
        path = tmp_path / r.source_file
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(r.xml, encoding="utf-8")
    whole = level_records(cruise_levels(files))
    monkeypatch.setattr(cruise_xml, "BLOCK_RECORDS", 7)
    blocks = level_records(cruise_levels(files))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        parts = level_records(read_cruise_files(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(map(str, whole.collect()))
    assert len(want) > 1000
    assert sorted(map(str, blocks.collect())) == want
    assert sorted(map(str, parts.collect())) == want


def test_odd_records(spark):
    # Made-up texts: records without fields, a sign in an attribute, an unknown element between records, no text at all.
    text = ('<missions xmlns="x"><mission startyear="2020" platform="a&gt;b/>" missionnumber="1"/>'
            '<mission startyear="2021" platform="c" missionnumber="2"><fishstation serialnumber="1"/><fishstation>'
            '<catchsample catchsampleid="3"><individual specimenid="1"/><prey><length>9</length></prey>'
            '<individual specimenid="2" ><age><length>8</length></age><length> 0.5</length></individual></catchsample>'
            '</fishstation></mission></missions>')
    files = spark.createDataFrame([("2021/a.xml", text), ("2021/b.xml", None), ("2021/c.xml", "")],
                                  "source_file string, xml string")
    levels = cruise_levels(files)
    assert sorted((r.row_order, r.startyear, r.platform) for r in levels["mission"].collect()) == [
        (0, 2020, "a>b/>"), (1, 2021, "c")]
    assert sorted((r.row_order, r.missionnumber, r.serialnumber) for r in levels["fishstation"].collect()) == [
        (0, 2, 1), (1, 2, None)]
    assert sorted((r.row_order, r.serialnumber, r.catchsampleid, r.specimenid, r.length)
                  for r in levels["individual"].collect()) == [(0, None, 3, 1, None), (1, None, 3, 2, 0.5)]
    assert all(df.count() == 0 for df in cruise_levels(files.where("false")).values())
