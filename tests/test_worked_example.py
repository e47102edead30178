"""A hand-checkable survey year, from raw rows to indices.

All rows below are made up for the test: one cruise, six tows, seven catch
parts and four measured fish, with strata drawn around known points.
"""

import datetime

import pytest

from trawlspark.operators import spatial as S
from trawlspark.plans.survey import Survey
from trawlspark.sources.tables import SurveyTables

FILE = "2020/input/biotic/biotic_cruiseNumber_2020000001_Testskip_2021-01-01T00.00.00.000Z.xml"
MK = (2020, 2020, "1000", 1)
STRATA_XML = (
    '<?xml version="1.0"?><metadata><peXml>&lt;ProjectedCoordinateSystem&gt;&lt;WKT&gt;'
    'PROJCS["Albers",GEOGCS["GCS_International_1924",DATUM["D_International_1924",'
    'SPHEROID["International_1924",6378388.0,297.0]]],PROJECTION["Albers"],'
    'PARAMETER["False_Easting",0.0],PARAMETER["False_Northing",0.0],'
    'PARAMETER["Central_Meridian",30.0],PARAMETER["Standard_Parallel_1",70.0],'
    'PARAMETER["Standard_Parallel_2",80.0],PARAMETER["Latitude_Of_Origin",75.0]]'
    '&lt;/WKT&gt;&lt;/ProjectedCoordinateSystem&gt;</peXml></metadata>')


def _tables(spark):
    proj = S.AlbersProjection(6378388.0, 297.0, 75.0, 30.0, 70.0, 80.0)
    pos = {1: (30.0, 75.0), 2: (30.5, 75.2), 3: (40.0, 75.0), 4: (30.2, 75.1),
           5: (30.1, 75.0), 6: (10.0, 70.0)}
    mission = spark.createDataFrame(
        [(*MK[1:], "Testskip", "2020000001", MK[0], "4", FILE, 0)],
        "startyear int, platform string, missionnumber int, platformname string, cruise string, "
        "survey_year int, missiontype string, source_file string, row_order long")
    tow_rows = [
        # serial, distance, depth count, max depth, gear
        (1, 1.5, None, 60.0, "3513"), (2, 1.0, None, 9002.0, "3513"), (3, 2.0, 3, 60.0, "3514"),
        (4, 1.0, 2, 40.0, "3513"), (5, 1.0, 2, 40.0, "3270"), (6, 1.0, 2, 40.0, "3513")]
    fs = spark.createDataFrame(
        [(*MK[1:], s, s, datetime.date(2020, 9, 1), "01:00", datetime.date(2020, 9, 1), "02:00",
          None, pos[s][1], pos[s][0], None, None, g, "1", "1", d, c, m, MK[0], "4", FILE, i)
         for i, (s, d, c, m, g) in enumerate(tow_rows)],
        "startyear int, platform string, missionnumber int, serialnumber long, station int, "
        "stationstartdate date, stationstarttime string, stationstopdate date, stationstoptime string, "
        "stationtype string, latitudestart double, longitudestart double, latitudeend double, "
        "longitudeend double, gear string, gearcondition string, samplequality string, "
        "distance double, fishingdepthcount int, fishingdepthmax double, survey_year int, "
        "missiontype string, source_file string, row_order long")
    catches = [  # serial, id, aphia, common name, count, weight, sample count, sample weight
        (1, 1, "126436", "torsk", 60, 0.3, 3, None), (1, 2, "126436", "torsk", 40, 0.2, 1, None),
        (1, 3, "126735", "lodde", 10, 0.02, None, None), (2, 1, "126436", "torsk", None, 9.9, 50, 0.25),
        (3, 1, "126417", "sild", 200, 0.4, None, None), (5, 1, "126436", "torsk", 999, 9.0, None, None),
        (6, 1, "126436", "torsk", 30, 0.15, None, None)]
    cs = spark.createDataFrame(
        [(*MK[1:], s, i, cm, "x", a, None, "10", w, c, lsw, lsc, None, None, None, None, None,
          MK[0], "4", FILE, k)
         for k, (s, i, a, cm, c, w, lsc, lsw) in enumerate(catches)],
        "startyear int, platform string, missionnumber int, serialnumber long, catchsampleid int, "
        "commonname string, catchcategory string, aphia string, scientificname string, group string, "
        "catchweight double, catchcount long, lengthsampleweight double, lengthsamplecount long, "
        "catchvolume double, lengthsamplevolume double, specimensamplecount long, "
        "agesamplecount long, catchpartnumber long, survey_year int, missiontype string, "
        "source_file string, row_order long")
    fish = [(1, 1, 1, 0.026), (1, 1, 2, 0.071), (1, 1, 3, 0.073), (1, 2, 1, 0.152)]
    ind = spark.createDataFrame(
        [(*MK[1:], s, c, sp, ln, MK[0], "4", FILE, k) for k, (s, c, sp, ln) in enumerate(fish)],
        "startyear int, platform string, missionnumber int, serialnumber long, catchsampleid int, "
        "specimenid int, length double, survey_year int, missiontype string, source_file string, "
        "row_order long")
    taxon = spark.createDataFrame(
        [("126436", "Gadus morhua", "cache"), ("126735", "Mallotus villosus", "cache"),
         ("126417", "Clupea harengus", "cache")], "aphiaid string, scientificname string, origin string")
    code_fix = spark.createDataFrame([], "tsn string, aphia string, norsknavn string, newtsn string, "
                                         "newcm string, rule_order int")
    groups = [("Boreogadus saida", 1, "126433"), ("Clupea harengus", 2, "126417"),
              ("Gadus morhua", 3, "126436"), ("Melanogrammus aeglefinus", 6, "126437"),
              ("Mallotus villosus", 7, "126735"), ("Sebastes mentella", 8, "127254"),
              ("Euphausiids total", 23, "krill"), ("Amphipods", 27, "amfipoder"),
              ("Jellyfish total", 28, "maneter")]
    sg = spark.createDataFrame(groups, "group string, group_order int, alias string")
    # Central Bank holds tows 1, 2, 4 and 5; Hopen Deep holds tow 3; tow 6 lies outside.
    cx, cy = proj.project(30.2, 75.1)
    hx, hy = proj.project(40.0, 75.0)
    verts = []
    for order, name, (x0, y0) in [(1, "Central Bank", (cx, cy)), (2, "Hopen Deep", (hx, hy))]:
        pts = [(x0 - 50000, y0 - 50000), (x0 + 50000, y0 - 50000), (x0 + 50000, y0 + 50000),
               (x0 - 50000, y0 + 50000), (x0 - 50000, y0 - 50000)]
        verts += [(order, name, 0, v, float(x), float(y)) for v, (x, y) in enumerate(pts)]
    sv = spark.createDataFrame(verts, "polygon_order int, stratum string, ring int, vertex int, "
                                      "x double, y double")
    sa = spark.createDataFrame([("Central Bank", 20000.0, 13546.0), ("Hopen Deep", 20000.0, 16486.0)],
                               "stratum string, full_area double, area_2020 double")
    lm = spark.createDataFrame([("strata", STRATA_XML)], "layer string, xml string")
    return SurveyTables(spark=spark, overrides={
        "mission": mission, "fishstation": fs, "catchsample": cs, "individual": ind, "taxon": taxon,
        "code_fix": code_fix, "species_group": sg, "stratum_vertex": sv, "stratum_area": sa,
        "layer_metadata": lm})


@pytest.fixture(scope="module")
def survey(spark):
    return Survey(_tables(spark))


def test_densities(survey):
    got = {(r["serialnumber"], r["aphia"]): (r["density"], r["biomass"])
           for r in survey.density.collect()}
    assert got[(1, "126436")] == pytest.approx((18520.0, 92.6))
    assert got[(1, "126735")] == pytest.approx((1852.0, 3.704))
    assert got[(2, "126436")] == pytest.approx((9260.0, 46.3))
    assert got[(3, "126417")] == pytest.approx((27780.0, 55.56))
    assert got[(6, "126436")] == pytest.approx((5556.0, 27.78))
    assert (5, "126436") not in got


def test_indices(survey):
    got = {r["group"]: r for r in survey.indices.collect()}
    assert got["Gadus morhua"]["abundance"] == pytest.approx(188.153940, abs=1e-6)
    assert got["Gadus morhua"]["biomass"] == pytest.approx(0.940770, abs=1e-6)
    assert got["Gadus morhua"]["biomass_keff"] == pytest.approx(3.574925, abs=1e-6)
    assert got["Mallotus villosus"]["abundance"] == pytest.approx(12.543596, abs=1e-6)
    assert got["Clupea harengus"]["abundance"] == pytest.approx(457.981080, abs=1e-6)
    assert got["Clupea harengus"]["biomass_keff"] == pytest.approx(5.404177, abs=1e-6)
    assert got["Boreogadus saida"]["abundance"] == 0 and got["Boreogadus saida"]["biomass_keff"] == 0
    assert got["Euphausiids total"]["biomass_keff"] is None
    assert "Sebastes mentella" not in got


def test_indices_with_empty_tows(survey):
    got = {r["group"]: r for r in survey.indices_with_empty_tows.collect()}
    assert got["Gadus morhua"]["abundance"] == pytest.approx(125.435960, abs=1e-6)


def test_length_summary_and_corrected_density(survey):
    rows = {r["lgr"]: r for r in survey.length_summary.where("serialnumber = 1 AND aphia = '126436'").collect()}
    assert sorted(rows) == [2.75, 7.25, 15.25]
    assert rows[2.75]["lengthgroup"] == "25 - 29 mm" and rows[2.75]["n"] == 1
    assert rows[7.25]["proportion"] == pytest.approx(0.5)
    assert rows[7.25]["sum_keff"] == pytest.approx(8.410465, abs=1e-6)
    assert rows[2.75]["lengthdistribution_keff"] == pytest.approx(250.0)
    assert rows[7.25]["lengthdistribution_keff"] == pytest.approx(210.261625, abs=1e-6)
    cd = survey.corrected_density.where("serialnumber = 1 AND aphia = '126436'").first()
    assert cd["sumkeff"] == pytest.approx(485.261625, abs=1e-6)
    assert cd["density_keff"] == pytest.approx(89870.452917, abs=1e-5)
    pct = {r["lgr"]: r["percent_keff"] for r in survey.length_frequency
           .where("scientificname = 'Gadus morhua'").collect()}
    assert pct[2.75] == pytest.approx(51.518601, abs=1e-6)
    assert sum(pct.values()) == pytest.approx(100.0)


def test_merge_checks(survey):
    rec = survey.reconciliation.first()
    assert rec["ok"] and rec["split_keys"] == 1 and rec["rows_in"] == 6 and rec["rows_out"] == 5
    fish = survey.fish.collect()
    assert len(fish) == 4 and {r["catchsampleid"] for r in fish} == {1}
