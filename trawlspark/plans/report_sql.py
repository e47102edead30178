"""Reference SQL of the reports, for checking the Spark jobs.

Each ``*_SQL`` constant is one self-contained SELECT over the input tables
registered as views under their own names (any SQL engine with window
functions, ``arg_min`` and ``unnest``; written for DuckDB).  It states what a
report returns in the most direct relational form, independent of how the
Spark job computes it: row identities instead of null-safe joins, brute-force
point-in-polygon over every edge, windowed first-part selection.  Tests run
both and compare.
"""

from __future__ import annotations

from trawlspark.sources.cruise_xml import CATCHSAMPLE_FIELDS, FISHSTATION_FIELDS, INDIVIDUAL_FIELDS

_TOW = "survey_year, startyear, platform, missionnumber, serialnumber"
_MK = "survey_year, startyear, platform, missionnumber"

# Years of the surveyed-area matrix; each is one column area_YEAR.
AREA_YEARS = list(range(2003, 2021))

_CTE: dict[str, str] = {}


def _cte(name: str, body: str) -> None:
    _CTE[name] = body


_cte("chosen", f"""SELECT {_MK}, max(source_file) AS chosen_file FROM mission GROUP BY {_MK}""")
for _lvl, _alias in [("mission", "cur_m"), ("fishstation", "cur_fs"),
                     ("catchsample", "cur_cs"), ("individual", "cur_ind")]:
    _cte(_alias, f"""SELECT t.* FROM {_lvl} t WHERE EXISTS (SELECT 1 FROM chosen c
        WHERE c.survey_year = t.survey_year AND c.startyear = t.startyear
          AND c.platform = t.platform AND c.missionnumber = t.missionnumber
          AND c.chosen_file = t.source_file)""")
_cte("rules", """
    SELECT 'code' AS kind, tsn, CAST(NULL AS VARCHAR) AS norsknavn, aphia,
           CAST(NULL AS VARCHAR) AS newtsn, CAST(NULL AS VARCHAR) AS newcm, n_rules
    FROM (SELECT tsn, aphia, row_number() OVER (PARTITION BY tsn ORDER BY rule_order DESC) AS rn,
                 count(*) OVER (PARTITION BY tsn) AS n_rules
          FROM code_fix WHERE norsknavn IS NULL) WHERE rn = 1
    UNION ALL
    SELECT 'code_name', tsn, norsknavn, aphia, newtsn, newcm, n_rules
    FROM (SELECT *, row_number() OVER (PARTITION BY tsn, norsknavn ORDER BY rule_order DESC) AS rn,
                 count(*) OVER (PARTITION BY tsn, norsknavn) AS n_rules
          FROM code_fix WHERE norsknavn IS NOT NULL) WHERE rn = 1""")
_cte("rec1", """
    SELECT c.* REPLACE (
        CASE WHEN r.tsn IS NOT NULL THEN r.newtsn ELSE c.catchcategory END AS catchcategory,
        CASE WHEN r.tsn IS NOT NULL THEN r.aphia ELSE c.aphia END AS aphia,
        CASE WHEN r.tsn IS NOT NULL THEN r.newcm ELSE c.commonname END AS commonname)
    FROM cur_cs c LEFT JOIN (SELECT * FROM rules WHERE kind = 'code_name') r
      ON c.catchcategory = r.tsn AND c.commonname = r.norsknavn""")
_cte("recoded", """
    SELECT c.* REPLACE (CASE WHEN r.tsn IS NOT NULL THEN r.aphia ELSE c.aphia END AS aphia)
    FROM rec1 c LEFT JOIN (SELECT * FROM rules WHERE kind = 'code') r ON c.catchcategory = r.tsn""")
_cte("named", """
    SELECT c.* REPLACE (coalesce(t.scientificname, c.commonname) AS scientificname)
    FROM recoded c LEFT JOIN taxon t ON t.aphiaid = c.aphia""")
_cte("raw_named", """
    SELECT c.* REPLACE (coalesce(t.scientificname, c.commonname) AS scientificname)
    FROM cur_cs c LEFT JOIN taxon t ON t.aphiaid = c.aphia""")
_cte("proj_doc", """
    SELECT CAST(regexp_extract(xml, 'SPHEROID\\["[^"]*",([-0-9.eE+]+)', 1) AS DOUBLE) AS a,
           CAST(regexp_extract(xml, 'SPHEROID\\["[^"]*",[^,]+,([-0-9.eE+]+)', 1) AS DOUBLE) AS invf,
           CAST(regexp_extract(lower(xml), 'parameter\\["central_meridian",([-0-9.e+]+)', 1) AS DOUBLE) AS lon0,
           CAST(regexp_extract(lower(xml), 'parameter\\["latitude_of_origin",([-0-9.e+]+)', 1) AS DOUBLE) AS lat0,
           CAST(regexp_extract(lower(xml), 'parameter\\["standard_parallel_1",([-0-9.e+]+)', 1) AS DOUBLE) AS lat1,
           CAST(regexp_extract(lower(xml), 'parameter\\["standard_parallel_2",([-0-9.e+]+)', 1) AS DOUBLE) AS lat2
    FROM layer_metadata WHERE layer = 'strata'""")
_cte("proj_e", """
    SELECT *, 2.0::DOUBLE / invf - 1.0::DOUBLE / (invf * invf) AS e2,
           sqrt(2.0::DOUBLE / invf - 1.0::DOUBLE / (invf * invf)) AS e FROM proj_doc""")
_Q = ("((1 - e2) * (sin(radians({p})) / (1 - e2 * sin(radians({p})) * sin(radians({p}))) "
      "- ln((1 - e * sin(radians({p}))) / (1 + e * sin(radians({p})))) / (2 * e)))")
_M = "(cos(radians({p})) / sqrt(1 - e2 * sin(radians({p})) * sin(radians({p}))))"
_cte("proj_nc", f"""
    SELECT *, ({_M.format(p='lat1')} * {_M.format(p='lat1')} - {_M.format(p='lat2')} * {_M.format(p='lat2')})
              / ({_Q.format(p='lat2')} - {_Q.format(p='lat1')}) AS n,
              {_Q.format(p='lat1')} AS q1, {_M.format(p='lat1')} AS m1, {_Q.format(p='lat0')} AS q0
    FROM proj_e""")
_cte("proj", """SELECT *, m1 * m1 + n * q1 AS c, a * sqrt(m1 * m1 + n * q1 - n * q0) / n AS rho0 FROM proj_nc""")
_cte("tows0", f"""
    SELECT f.*, m.platformname, m.cruise,
           (f.latitudestart + coalesce(f.latitudeend, f.latitudestart)) / 2 AS lat,
           (f.longitudestart + coalesce(f.longitudeend, f.longitudestart)) / 2 AS lon,
           row_number() OVER () AS tid
    FROM cur_fs f JOIN cur_m m USING ({_MK})
    WHERE (f.stationtype IS NULL OR f.stationtype = '9') AND f.gear IN ('3513', '3514')
      AND f.gearcondition = '1' AND f.samplequality = '1'""")
_cte("tows_xy", f"""
    SELECT t.*, p.a * sqrt(p.c - p.n * {_Q.format(p='t.lat')}) / p.n * sin(p.n * radians(t.lon - p.lon0)) AS x,
           p.rho0 - p.a * sqrt(p.c - p.n * {_Q.format(p='t.lat')}) / p.n * cos(p.n * radians(t.lon - p.lon0)) AS y
    FROM tows0 t, proj p""")
_cte("edges", """
    SELECT a.polygon_order, a.stratum, a.ring, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM stratum_vertex a JOIN stratum_vertex b
      ON a.polygon_order = b.polygon_order AND a.ring = b.ring AND b.vertex = a.vertex + 1""")


def _pip(points: str, pid: str) -> str:
    """Brute force: every point against every edge of every polygon."""
    return f"""
    SELECT {pid}, polygon_order, min(stratum) AS stratum, ring,
           sum(CASE WHEN ((y1 > py) <> (y2 > py)) AND px < (x2 - x1) * (py - y1) / (y2 - y1) + x1
                    THEN 1 ELSE 0 END) % 2 = 1 AS inside,
           bool_or((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) = 0
                   AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND py BETWEEN least(y1, y2) AND greatest(y1, y2)) AS touches
    FROM (SELECT {pid}, x AS px, y AS py FROM {points} WHERE x IS NOT NULL AND y IS NOT NULL) p, edges
    GROUP BY {pid}, polygon_order, ring"""


def _cover(rings: str, pid: str) -> str:
    return f"""
    SELECT {pid}, arg_min(stratum, polygon_order) AS stratum FROM (
      SELECT {pid}, polygon_order, min(stratum) AS stratum
      FROM {rings}
      GROUP BY {pid}, polygon_order
      HAVING bool_or(ring = 0 AND (inside OR touches))
         AND NOT bool_or(ring > 0 AND inside AND NOT touches)) GROUP BY {pid}"""


_cte("tow_rings", _pip("tows_xy", "tid"))
_cte("tow_cover", _cover("tow_rings", "tid"))
_cte("tows", """
    SELECT t.*, c.stratum,
           coalesce(t.fishingdepthcount, CASE
             WHEN t.fishingdepthmax IS NULL THEN NULL
             WHEN t.fishingdepthmax < 9000 THEN CAST(floor(t.fishingdepthmax / 20) AS INTEGER)
             WHEN t.fishingdepthmax IN (9001, 9006, 9009, 9011, 9013) THEN 1
             WHEN t.fishingdepthmax IN (9002, 9007, 9010, 9012, 9014) THEN 2
             WHEN t.fishingdepthmax IN (9003, 9008, 9018) THEN 3
             WHEN t.fishingdepthmax = 9004 THEN 4
             WHEN t.fishingdepthmax = 9005 THEN 5
             WHEN t.fishingdepthmax = 9019 THEN 7 END) AS layers
    FROM tows_xy t LEFT JOIN tow_cover c USING (tid)""")
_cte("kept_alias", """
    SELECT DISTINCT lower(alias) AS la FROM species_group
    WHERE "group" IN ('Euphausiids total', 'Amphipods', 'Jellyfish total')""")
_cte("kept", f"""
    SELECT n.* FROM named n
    WHERE EXISTS (SELECT 1 FROM tows t WHERE t.survey_year = n.survey_year AND t.startyear = n.startyear
                  AND t.platform = n.platform AND t.missionnumber = n.missionnumber
                  AND t.serialnumber = n.serialnumber)
      AND (n."group" IN ('10', '13')
           OR lower(n.aphia) IN (SELECT la FROM kept_alias)
           OR lower(n.commonname) IN (SELECT la FROM kept_alias)
           OR lower(n.scientificname) IN (SELECT la FROM kept_alias))""")
_cte("imputed", """
    SELECT * REPLACE (
        CASE WHEN catchcount IS NULL AND lengthsamplecount IS NOT NULL THEN lengthsamplecount ELSE catchcount END AS catchcount,
        CASE WHEN catchcount IS NULL AND lengthsamplecount IS NOT NULL THEN lengthsampleweight ELSE catchweight END AS catchweight)
    FROM kept""")
_SUMS = ["catchweight", "catchvolume", "catchcount", "lengthsampleweight", "lengthsamplevolume",
         "lengthsamplecount", "specimensamplecount", "agesamplecount"]
_cte("split", f"""
    SELECT {_TOW}, aphia, count(*) AS n_parts,
           arg_min(catchsampleid, row_order * 1000000 + catchsampleid) AS first_catchsampleid
    FROM imputed GROUP BY {_TOW}, aphia HAVING count(*) > 1""")
_cte("merged_pre", f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT * REPLACE ({", ".join(f"CASE WHEN count({c}) OVER w = count(*) OVER w THEN sum({c}) OVER w END AS {c}" for c in _SUMS)}),
             row_number() OVER (PARTITION BY {_TOW}, aphia ORDER BY row_order, catchsampleid) AS rn
      FROM imputed WINDOW w AS (PARTITION BY {_TOW}, aphia)) WHERE rn = 1""")
_cte("merged", f"""
    SELECT m.*, t.stratum, t.distance, t.fishingdepthcount, t.fishingdepthmax, t.layers, t.lat, t.lon,
           t.platformname, t.station, t.stationstartdate, t.stationstarttime, t.stationstopdate,
           t.stationstoptime
    FROM merged_pre m JOIN tows t USING ({_TOW})""")
_cte("year_check", "SELECT survey_year, bool_or(coalesce(layers > 8, false)) AS checked FROM merged GROUP BY survey_year")
_cte("rejects", """
    SELECT m.*, CASE WHEN m.layers IS NULL THEN 'null layers' ELSE 'over 8' END AS reason
    FROM merged m JOIN year_check y USING (survey_year)
    WHERE y.checked AND (m.layers IS NULL OR m.layers > 8)""")


def _dens(measure: str) -> str:
    return (f"CASE WHEN {measure} IS NULL OR distance IS NULL OR layers IS NULL OR distance = 0 THEN NULL "
            f"WHEN layers = 0 THEN 0.0::DOUBLE "
            f"ELSE (CAST({measure} AS DOUBLE) * 1852.0::DOUBLE) / (20.0::DOUBLE * (distance / CAST(layers AS DOUBLE))) END")


_cte("dens", f"""
    SELECT m.*, {_dens('catchcount')} AS density, {_dens('catchweight')} AS biomass,
           row_number() OVER () AS rid
    FROM merged m JOIN year_check y USING (survey_year)
    WHERE NOT (y.checked AND (m.layers IS NULL OR m.layers > 8))""")
_cte("grp", 'SELECT "group", min(group_order) AS group_order FROM species_group GROUP BY "group"')
_cte("assign", """
    SELECT d.* EXCLUDE ("group"), g."group", g.group_order FROM dens d JOIN (
      SELECT DISTINCT d.rid, a."group" FROM dens d JOIN
        (SELECT DISTINCT lower(alias) AS la, "group" FROM species_group) a
        ON a.la = lower(d.aphia) OR a.la = lower(d.commonname) OR a.la = lower(d.scientificname)) x
      ON x.rid = d.rid JOIN grp g ON g."group" = x."group" """)
_cte("totals", f"""
    SELECT t.*, g."group", g.group_order,
           coalesce((SELECT sum(a.density) FROM assign a WHERE a.survey_year = t.survey_year
                     AND a.startyear = t.startyear AND a.platform = t.platform
                     AND a.missionnumber = t.missionnumber AND a.serialnumber = t.serialnumber
                     AND a."group" = g."group"), 0) AS density,
           coalesce((SELECT sum(a.biomass) FROM assign a WHERE a.survey_year = t.survey_year
                     AND a.startyear = t.startyear AND a.platform = t.platform
                     AND a.missionnumber = t.missionnumber AND a.serialnumber = t.serialnumber
                     AND a."group" = g."group"), 0) AS biomass
    FROM (SELECT DISTINCT {_TOW}, stratum FROM dens) t CROSS JOIN grp g""")
_cte("means", """
    SELECT survey_year, stratum, "group", min(group_order) AS group_order, count(*) AS n_tows,
           avg(density) AS mean_density, avg(biomass) AS mean_biomass
    FROM totals WHERE stratum IS NOT NULL GROUP BY survey_year, stratum, "group" """)
_cte("coverage", "\n    UNION ALL ".join(
    f"SELECT stratum, {y} AS survey_year, CAST(area_{y} AS DOUBLE) AS coverage, full_area FROM stratum_area"
    for y in AREA_YEARS))
_cte("raised", """
    SELECT y.survey_year, c.stratum, g."group", g.group_order, c.coverage,
           coalesce(m.mean_density * c.coverage, 0) AS raised_density,
           coalesce(m.mean_biomass * c.coverage, 0) AS raised_biomass
    FROM (SELECT DISTINCT survey_year FROM dens) y JOIN coverage c USING (survey_year) CROSS JOIN grp g
    LEFT JOIN means m ON m.survey_year = y.survey_year AND m.stratum = c.stratum AND m."group" = g."group" """)
_cte("recon", """
    SELECT i.survey_year, i.rows_in, coalesce(s.split_keys, 0) AS split_keys,
           coalesce(o.rows_out, 0) AS rows_out, i.rows_in - coalesce(s.extra, 0) AS expected_out,
           coalesce(o.rows_out, 0) = i.rows_in - coalesce(s.extra, 0) AS ok
    FROM (SELECT survey_year, count(*) AS rows_in FROM imputed GROUP BY 1) i
    LEFT JOIN (SELECT survey_year, count(*) AS split_keys, sum(n_parts - 1) AS extra FROM split GROUP BY 1) s USING (survey_year)
    LEFT JOIN (SELECT survey_year, count(*) AS rows_out FROM merged_pre GROUP BY 1) o USING (survey_year)""")
_cte("unresolved", """
    SELECT 'raw' AS stage, survey_year, startyear, platform, missionnumber, serialnumber, catchsampleid,
           catchcategory, aphia FROM raw_named WHERE scientificname IS NULL
    UNION ALL
    SELECT 'recoded', survey_year, startyear, platform, missionnumber, serialnumber, catchsampleid,
           catchcategory, aphia FROM named WHERE scientificname IS NULL""")
_cte("bad_years", "SELECT survey_year FROM unresolved UNION SELECT survey_year FROM recon WHERE NOT ok")


def _indices(raised: str) -> str:
    return f"""
    SELECT survey_year, "group", min(group_order) AS group_order,
           sum(raised_density) / 1000000.0::DOUBLE AS abundance,
           sum(raised_biomass) / 1000000.0::DOUBLE AS biomass,
           sum(raised_biomass) / 1000000.0::DOUBLE * CASE "group"
             WHEN 'Boreogadus saida' THEN 5.0::DOUBLE WHEN 'Clupea harengus' THEN 5.9::DOUBLE
             WHEN 'Gadus morhua' THEN 3.8::DOUBLE WHEN 'Mallotus villosus' THEN 5.0::DOUBLE
             WHEN 'Melanogrammus aeglefinus' THEN 2.8::DOUBLE END AS biomass_keff
    FROM {raised}
    WHERE "group" NOT IN ('Sebastes mentella', 'Liparidae')
      AND survey_year NOT IN (SELECT survey_year FROM bad_years)
    GROUP BY survey_year, "group" """


_cte("totals_all", f"""
    SELECT t.*, g."group", g.group_order,
           coalesce((SELECT sum(a.density) FROM assign a WHERE a.survey_year = t.survey_year
                     AND a.startyear = t.startyear AND a.platform = t.platform
                     AND a.missionnumber = t.missionnumber AND a.serialnumber = t.serialnumber
                     AND a."group" = g."group"), 0) AS density,
           coalesce((SELECT sum(a.biomass) FROM assign a WHERE a.survey_year = t.survey_year
                     AND a.startyear = t.startyear AND a.platform = t.platform
                     AND a.missionnumber = t.missionnumber AND a.serialnumber = t.serialnumber
                     AND a."group" = g."group"), 0) AS biomass
    FROM (SELECT DISTINCT {_TOW}, stratum FROM tows) t CROSS JOIN grp g""")
_cte("means_all", """
    SELECT survey_year, stratum, "group", avg(density) AS mean_density, avg(biomass) AS mean_biomass
    FROM totals_all WHERE stratum IS NOT NULL GROUP BY survey_year, stratum, "group" """)
_cte("raised_all", """
    SELECT y.survey_year, c.stratum, g."group", g.group_order,
           coalesce(m.mean_density * c.coverage, 0) AS raised_density,
           coalesce(m.mean_biomass * c.coverage, 0) AS raised_biomass
    FROM (SELECT DISTINCT survey_year FROM dens) y JOIN coverage c USING (survey_year) CROSS JOIN grp g
    LEFT JOIN means_all m ON m.survey_year = y.survey_year AND m.stratum = c.stratum AND m."group" = g."group" """)

# -- lengths -------------------------------------------------------------------------
_cte("id_map", f"""
    SELECT DISTINCT i.survey_year, i.startyear, i.platform, i.missionnumber, i.serialnumber,
           i.catchsampleid AS original_catchsampleid, m.catchsampleid AS surviving
    FROM imputed i JOIN merged_pre m USING ({_TOW}) WHERE i.aphia IS NOT DISTINCT FROM m.aphia""")
_cte("fish", f"""
    SELECT f.survey_year, f.startyear, f.platform, f.missionnumber, f.serialnumber,
           d.catchsampleid, f.catchsampleid AS original_catchsampleid, f.specimenid, f.length,
           d.aphia, d.scientificname, d.stratum, d.catchcount, d.lengthsamplecount,
           d.platformname, d.station, d.stationstartdate, d.stationstarttime, d.stationstopdate,
           d.stationstoptime, d.lat, d.lon, d.distance, d.layers
    FROM cur_ind f
    JOIN id_map im ON im.survey_year = f.survey_year AND im.startyear = f.startyear
         AND im.platform = f.platform AND im.missionnumber = f.missionnumber
         AND im.serialnumber = f.serialnumber AND im.original_catchsampleid = f.catchsampleid
    JOIN dens d ON d.survey_year = f.survey_year AND d.startyear = f.startyear
         AND d.platform = f.platform AND d.missionnumber = f.missionnumber
         AND d.serialnumber = f.serialnumber AND d.catchsampleid = im.surviving""")
_cte("fish_lgr", """
    SELECT *, trunc((length * 100) / 0.5::DOUBLE) * 0.5::DOUBLE + 0.25::DOUBLE AS lgr FROM fish""")
_cte("fish_cls", """
    SELECT *,
      CASE WHEN lgr IS NULL THEN NULL ELSE
        CAST(CAST((lgr - 0.25::DOUBLE) * 10 AS INTEGER) AS VARCHAR) || ' - ' ||
        CAST(CAST((lgr - 0.25::DOUBLE) * 10 AS INTEGER) + 4 AS VARCHAR) || ' mm' END AS lengthgroup,
      CASE
        WHEN lgr IS NULL OR aphia IS NULL THEN 1.0::DOUBLE
        WHEN aphia IN ('126436', '126437', '126441', '126433') THEN
          CASE WHEN lgr < 2.8::DOUBLE THEN 10.0::DOUBLE
               WHEN lgr < 14.7::DOUBLE THEN 17.065::DOUBLE * exp(-0.1932::DOUBLE * lgr) ELSE 1.0::DOUBLE END
        WHEN aphia = '126417' THEN
          CASE WHEN lgr < 4.1::DOUBLE THEN 30.0::DOUBLE
               WHEN lgr < 9.8::DOUBLE THEN 357.23::DOUBLE * exp(-0.6007::DOUBLE * lgr) ELSE 1.0::DOUBLE END
        WHEN aphia = '126735' THEN
          CASE WHEN lgr < 11.7::DOUBLE THEN 7.2075::DOUBLE * exp(-0.1688::DOUBLE * lgr) ELSE 1.0::DOUBLE END
        ELSE 1.0::DOUBLE END AS keff
    FROM fish_lgr""")
_SUMMARY_TOW_KEY = ("survey_year, platformname, station, stratum, serialnumber, stationstartdate, "
                    "stationstarttime, stationstopdate, stationstoptime, lat, lon, distance, layers, "
                    "aphia, scientificname, catchcount, lengthsamplecount")
_cte("summary0", f"""
    SELECT {_SUMMARY_TOW_KEY}, lgr, lengthgroup,
           CASE WHEN count(length) = count(*) THEN avg(length) END AS avg_length,
           CASE WHEN count(length) = count(*) THEN min(length) END AS min_length,
           CASE WHEN count(length) = count(*) THEN max(length) END AS max_length,
           count(*) AS n, sum(keff) AS sum_keff
    FROM fish_cls GROUP BY ALL""")
_cte("summary", """
    SELECT *, CAST(catchcount AS DOUBLE) * proportion AS lengthdistribution,
           CAST(catchcount AS DOUBLE) / CAST(n AS DOUBLE) * sum_keff * proportion AS lengthdistribution_keff
    FROM (SELECT *, CASE WHEN lengthsamplecount IS NULL OR lengthsamplecount = 0 THEN NULL
                         ELSE CAST(n AS DOUBLE) / CAST(lengthsamplecount AS DOUBLE) END AS proportion
          FROM summary0)""")
_KEFF_IN = "('126436', '126437', '126441', '126433', '126417', '126735')"
_cte("corrected", f"""
    SELECT *, {_dens('catchcount')} AS density, {_dens('sumkeff')} AS density_keff FROM (
      SELECT {_SUMMARY_TOW_KEY},
             coalesce(sum(CASE WHEN lgr IS NOT NULL THEN lengthdistribution_keff END), 0.0::DOUBLE) AS sumkeff
      FROM summary WHERE aphia IN {_KEFF_IN} GROUP BY ALL)""")
_cte("freq0", f"""
    SELECT survey_year, scientificname, lgr, min(lengthgroup) AS lengthgroup,
           coalesce(sum(lengthdistribution), 0.0::DOUBLE) AS frequency,
           coalesce(sum(CASE WHEN aphia IN {_KEFF_IN} THEN lengthdistribution_keff END), 0.0::DOUBLE) AS fk,
           bool_or(aphia IN {_KEFF_IN}) AS has_keff
    FROM summary WHERE lgr IS NOT NULL GROUP BY survey_year, scientificname, lgr""")
_cte("freq1", """
    SELECT *, sum(frequency) OVER w AS total,
           CASE WHEN bool_or(coalesce(has_keff, false)) OVER w THEN fk END AS frequency_keff
    FROM freq0 WINDOW w AS (PARTITION BY survey_year, scientificname)""")
_cte("freq", """
    SELECT survey_year, scientificname, lgr, lengthgroup, frequency,
           CASE WHEN total = 0 THEN NULL ELSE 100.0::DOUBLE * frequency / total END AS percent,
           frequency_keff,
           CASE WHEN total_k IS NULL OR total_k = 0 THEN NULL ELSE 100.0::DOUBLE * frequency_keff / total_k END AS percent_keff
    FROM (SELECT *, sum(frequency_keff) OVER (PARTITION BY survey_year, scientificname) AS total_k FROM freq1)""")


def _with(*names: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({_CTE[n]})" for n in names) + "\n"


_CUR = ("chosen", "cur_m", "cur_fs", "cur_cs", "cur_ind")
_NAMES = _CUR + ("rules", "rec1", "recoded", "named", "raw_named")
_TOWS = _NAMES + ("proj_doc", "proj_e", "proj_nc", "proj", "tows0", "tows_xy", "edges",
                  "tow_rings", "tow_cover", "tows")
_MERGE = _TOWS + ("kept_alias", "kept", "imputed", "split", "merged_pre", "merged", "year_check")
_DENS = _MERGE + ("rejects", "dens")
_IDX = _DENS + ("grp", "assign", "totals", "means", "coverage", "raised", "recon", "unresolved",
                "bad_years")
_LEN = _DENS + ("id_map", "fish", "fish_lgr", "fish_cls", "summary0", "summary")

CURRENT_SURVEY_FILES_SQL = _with("chosen") + f"""
SELECT c.survey_year, c.startyear, c.platform, c.missionnumber,
       (SELECT count(DISTINCT source_file) FROM mission m WHERE m.survey_year = c.survey_year
          AND m.startyear = c.startyear AND m.platform = c.platform AND m.missionnumber = c.missionnumber) AS n_files,
       c.chosen_file,
       coalesce((SELECT list(DISTINCT source_file ORDER BY source_file) FROM mission m
          WHERE m.survey_year = c.survey_year AND m.startyear = c.startyear AND m.platform = c.platform
            AND m.missionnumber = c.missionnumber AND m.source_file <> c.chosen_file), []) AS dropped_files
FROM chosen c"""
CODE_FIX_RULES_SQL = _with("rules") + "SELECT * FROM rules"
RECODED_CATCHES_SQL = _with(*_NAMES) + f"""
SELECT {_TOW}, catchsampleid, source_file, row_order, catchcategory, aphia, commonname FROM recoded"""
NAMED_CATCHES_SQL = _with(*_NAMES) + f"""
SELECT {_TOW}, catchsampleid, row_order, aphia, commonname, scientificname FROM named"""
DISTINCT_TAXA_SQL = _with(*_NAMES) + """
SELECT aphia, bool_or(src = 'raw') AS in_raw, bool_or(src = 'rec') AS in_recoded FROM (
  SELECT aphia, 'raw' AS src FROM cur_cs WHERE aphia IS NOT NULL
  UNION ALL SELECT aphia, 'rec' FROM recoded WHERE aphia IS NOT NULL) GROUP BY aphia"""
TAXA_REFRESH_SQL = _with(*_NAMES) + """
SELECT aphiaid, scientificname, origin FROM taxon WHERE origin = 'cache'
UNION ALL
SELECT aphiaid, scientificname, origin FROM taxon WHERE origin = 'registry'
  AND aphiaid IN (SELECT aphia FROM cur_cs UNION SELECT aphia FROM recoded)
  AND aphiaid NOT IN (SELECT aphiaid FROM taxon WHERE origin = 'cache')"""
UNRESOLVED_NAMES_SQL = _with(*_NAMES, "unresolved") + "SELECT * FROM unresolved"
VALID_TOWS_SQL = _with(*_TOWS) + f"""
SELECT {_TOW}, platformname, cruise, station, stationstartdate, distance, fishingdepthcount,
       fishingdepthmax, lat, lon, stratum FROM tows"""
TOW_DEPTH_LAYERS_SQL = _with(*_TOWS) + f"""
SELECT {_TOW}, fishingdepthcount, fishingdepthmax, layers, fishingdepthcount IS NULL AS from_code FROM tows"""
PROJECTED_TOWS_SQL = _with(*_TOWS) + f"""
SELECT {_TOW}, lon, lat, x, y FROM tows WHERE lat IS NOT NULL AND lon IS NOT NULL"""
TOW_STRATA_SQL = _with(*_TOWS) + f"SELECT {_TOW}, x, y, stratum FROM tows"
UNASSIGNED_TOWS_SQL = _with(*_TOWS) + f"""
SELECT {_TOW}, lat, lon,
       CASE WHEN latitudestart IS NULL OR longitudestart IS NULL THEN 'no position' ELSE 'outside' END AS reason
FROM tows WHERE stratum IS NULL"""
TOW_MAP_LAYER_SQL = _with(*_TOWS) + f"SELECT {_TOW}, platformname, lat, lon, x, y, stratum FROM tows"
SURVEY_EXTENT_SQL = _with(*_TOWS) + """
SELECT t.survey_year, least(min(t.x), (SELECT min(x) FROM stratum_vertex)) AS min_x,
       greatest(max(t.x), (SELECT max(x) FROM stratum_vertex)) AS max_x,
       least(min(t.y), (SELECT min(y) FROM stratum_vertex)) AS min_y,
       greatest(max(t.y), (SELECT max(y) FROM stratum_vertex)) AS max_y
FROM tows t WHERE t.x IS NOT NULL AND t.y IS NOT NULL GROUP BY t.survey_year"""
KEPT_CATCHES_SQL = _with(*_MERGE) + f"""
SELECT {_TOW}, catchsampleid, row_order, aphia, scientificname, "group" FROM kept"""
IMPUTED_CATCHES_SQL = _with(*_MERGE) + f"""
SELECT {_TOW}, catchsampleid, row_order, aphia, catchcount, catchweight, lengthsamplecount,
       lengthsampleweight FROM imputed"""
SPLIT_CATCH_KEYS_SQL = _with(*_MERGE) + "SELECT * FROM split"
MERGED_CATCH_PARTS_SQL = _with(*_MERGE) + f"""
SELECT {_TOW}, aphia, catchsampleid, scientificname, "group", catchcount, catchweight,
       lengthsamplecount, lengthsampleweight, stratum, distance, fishingdepthcount, fishingdepthmax
FROM merged"""
MERGE_RECONCILIATION_SQL = _with(*_IDX) + "SELECT * FROM recon"
DEPTH_LAYER_REJECTS_SQL = _with(*_DENS) + f"SELECT {_TOW}, aphia, layers, reason FROM rejects"
TOW_CATCH_DENSITY_SQL = _with(*_DENS) + f"""
SELECT {_TOW}, aphia, catchsampleid, scientificname, stratum, catchcount, catchweight, distance,
       layers, density, biomass FROM dens"""
MISSING_DENSITY_SQL = _with(*_DENS) + f"""
SELECT {_TOW}, catchsampleid, aphia, scientificname, catchcount, distance, layers,
       CASE WHEN catchcount IS NULL THEN 'no count' WHEN distance IS NULL THEN 'no distance'
            WHEN layers IS NULL THEN 'no layers' WHEN distance = 0 THEN 'zero distance' END AS reason
FROM dens WHERE density IS NULL"""
SPECIES_DENSITY_MATRIX_SQL = _with(*_DENS) + f"""
SELECT t.survey_year, t.startyear, t.platform, t.missionnumber, t.serialnumber, s.scientificname,
       coalesce(sum(d.density), 0) AS density, coalesce(sum(d.biomass), 0) AS biomass
FROM (SELECT DISTINCT {_TOW} FROM dens) t
JOIN (SELECT DISTINCT survey_year, scientificname FROM dens) s USING (survey_year)
LEFT JOIN dens d ON d.survey_year = t.survey_year AND d.startyear = t.startyear AND d.platform = t.platform
  AND d.missionnumber = t.missionnumber AND d.serialnumber = t.serialnumber
  AND d.scientificname IS NOT DISTINCT FROM s.scientificname
GROUP BY ALL"""
CATCH_GROUP_ASSIGNMENT_SQL = _with(*_IDX) + f"""
SELECT {_TOW}, catchsampleid, aphia, scientificname, "group", group_order, density, biomass FROM assign"""
TOW_GROUP_TOTALS_SQL = _with(*_IDX) + "SELECT * FROM totals"
STRATUM_GROUP_MEANS_SQL = _with(*_IDX) + "SELECT * FROM means"
COVERAGE_BY_YEAR_SQL = _with("coverage") + "SELECT * FROM coverage"
STRATUM_RAISED_INDICES_SQL = _with(*_IDX) + "SELECT * FROM raised"
SURVEY_INDICES_SQL = _with(*_IDX) + _indices("raised")
SURVEY_INDICES_WITH_EMPTY_TOWS_SQL = _with(*_IDX, "totals_all", "means_all", "raised_all") + _indices("raised_all")

_TOW_COLUMNS = """nation, catchplatform, station, fixedstation, stationstartdate, stationstarttime, stationstopdate,
  stationstoptime, stationtype, latitudestart, longitudestart, latitudeend, longitudeend, system, area, location,
  bottomdepthstart, bottomdepthstop, bottomdepthmean, fishingdepthstart, fishingdepthstop, fishingdepthcount,
  fishingdepthmax, fishingdepthmin, fishingdepthmean, fishingdepthtemperature, gearno, sweeplength, gear, gearcount,
  direction, gearflow, vesselspeed, logstart, logstop, distance, gearcondition, samplequality"""
_cte("species_values", SPECIES_DENSITY_MATRIX_SQL[SPECIES_DENSITY_MATRIX_SQL.rindex("SELECT t.survey_year"):])
WIDE_TOWS_SQL = _with(*_IDX, "species_values") + f"""
SELECT {_TOW}, platformname, cruise, {_TOW_COLUMNS}, lat, lon, stratum, species, "groups"
FROM tows JOIN (
  SELECT {_TOW}, list({{'scientificname': scientificname, 'density': density, 'biomass': biomass}}
                      ORDER BY scientificname NULLS FIRST) AS species
  FROM species_values GROUP BY ALL) USING ({_TOW})
JOIN (
  SELECT {_TOW}, list({{'group': "group", 'density': density, 'biomass': biomass}} ORDER BY group_order, "group") AS "groups"
  FROM (SELECT DISTINCT {_TOW}, "group", group_order, density, biomass FROM totals) GROUP BY ALL) USING ({_TOW})"""
INDEX_PRECISION_SQL = _with(*_IDX) + f""", published AS ({_indices("raised")}),
area AS (SELECT survey_year, stratum, coalesce(coverage, 0) AS area FROM coverage),
spread AS (
  SELECT survey_year, stratum, "group", count(*) AS n, coalesce(var_samp(density), 0) AS vd,
         coalesce(var_samp(biomass), 0) AS vb
  FROM totals WHERE stratum IS NOT NULL GROUP BY ALL),
errors AS (
  SELECT survey_year, "group", sqrt(sum(area * area * vd / n)) / 1000000 AS a, sqrt(sum(area * area * vb / n)) / 1000000 AS b
  FROM spread JOIN area USING (survey_year, stratum) GROUP BY ALL),
strata AS (
  SELECT survey_year, count(*) FILTER (area > 0 AND n = 1) AS single_tow_strata,
         count(*) FILTER (area > 0 AND n IS NULL) AS unsampled_strata
  FROM area LEFT JOIN (SELECT DISTINCT survey_year, stratum, n FROM spread) USING (survey_year, stratum) GROUP BY ALL)
SELECT survey_year, "group", group_order, abundance, coalesce(a, 0) AS abundance_se,
       coalesce(a, 0) / nullif(abundance, 0) AS abundance_cv, biomass, coalesce(b, 0) AS biomass_se,
       coalesce(b, 0) / nullif(biomass, 0) AS biomass_cv, single_tow_strata, unsampled_strata
FROM published LEFT JOIN errors USING (survey_year, "group") LEFT JOIN strata USING (survey_year)"""
COVERAGE_GAPS_SQL = _with("coverage") + """
SELECT stratum, survey_year, 'not surveyed' AS issue FROM coverage WHERE coverage = 0
UNION ALL SELECT stratum, survey_year, 'no value' FROM coverage WHERE coverage IS NULL
UNION ALL SELECT DISTINCT stratum, CAST(NULL AS INTEGER), 'no polygon' FROM stratum_area
  WHERE stratum NOT IN (SELECT stratum FROM stratum_vertex)
UNION ALL SELECT DISTINCT stratum, CAST(NULL AS INTEGER), 'no area' FROM stratum_vertex
  WHERE stratum NOT IN (SELECT stratum FROM stratum_area)"""
GROUP_ALIAS_OVERLAPS_SQL = _with("grp") + """
SELECT alias_lower, list("group" ORDER BY group_order, "group") AS groups, CAST(count(*) AS INTEGER) AS n_groups
FROM (SELECT DISTINCT lower(s.alias) AS alias_lower, s."group", g.group_order
      FROM species_group s JOIN grp g USING ("group"))
GROUP BY alias_lower HAVING count(*) >= 2"""
REPARENTED_INDIVIDUALS_SQL = _with(*_LEN) + f"""
SELECT {_TOW}, catchsampleid, original_catchsampleid, specimenid, length, aphia, scientificname, stratum,
       catchcount, lengthsamplecount FROM fish"""
INDIVIDUAL_LENGTH_CLASSES_SQL = _with(*_LEN) + f"""
SELECT {_TOW}, catchsampleid, specimenid, aphia, length, lgr, lengthgroup, keff FROM fish_cls"""


def _length_stats(keys: str) -> str:
    return f"""
SELECT {keys}, count(*) AS n_fish,
       CASE WHEN count(length) = count(*) THEN avg(length) END AS avg_length,
       CASE WHEN count(length) = count(*) THEN min(length) END AS min_length,
       CASE WHEN count(length) = count(*) THEN max(length) END AS max_length,
       sum(keff) AS sum_keff
FROM fish_cls GROUP BY {keys}"""


STRATUM_LENGTH_STATS_SQL = _with(*_LEN) + _length_stats("survey_year, stratum, aphia, scientificname")
SURVEY_LENGTH_STATS_SQL = _with(*_LEN) + _length_stats("survey_year, aphia, scientificname")
LENGTH_CLASS_SUMMARY_SQL = _with(*_LEN) + "SELECT * FROM summary"
CORRECTED_TOW_DENSITY_SQL = _with(*_LEN, "corrected") + "SELECT * FROM corrected"
LENGTH_FREQUENCY_SQL = _with(*_LEN, "freq0", "freq1", "freq") + "SELECT * FROM freq"
LENGTH_CLASS_ORDER_SQL = _with(*_LEN) + """
SELECT survey_year, lgr, lengthgroup, CAST(row_number() OVER (PARTITION BY survey_year ORDER BY lgr) AS INTEGER) AS class_order
FROM (SELECT DISTINCT survey_year, lgr, lengthgroup FROM summary WHERE lgr IS NOT NULL)"""
DENSITY_MAP_LAYER_SQL = _with(*_LEN, "corrected") + f"""
SELECT c.survey_year, c.serialnumber, c.station, c.platformname, c.aphia, c.scientificname, c.lat, c.lon,
       p.a * sqrt(p.c - p.n * {_Q.format(p='c.lat')}) / p.n * sin(p.n * radians(c.lon - p.lon0)) AS x,
       p.rho0 - p.a * sqrt(p.c - p.n * {_Q.format(p='c.lat')}) / p.n * cos(p.n * radians(c.lon - p.lon0)) AS y,
       c.density_keff,
       CASE WHEN c.density_keff IS NULL THEN NULL WHEN c.density_keff >= 1000000 THEN 5
            WHEN c.density_keff >= 100000 THEN 4 WHEN c.density_keff >= 10000 THEN 3
            WHEN c.density_keff >= 1000 THEN 2 WHEN c.density_keff >= 100 THEN 1 ELSE 0 END AS decade_class
FROM corrected c, proj p WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL"""
LENGTH_MAP_LAYER_SQL = _with(*_LEN) + f"""
SELECT s.survey_year, s.serialnumber, s.station, s.platformname, s.aphia, s.scientificname, s.lat, s.lon,
       p.a * sqrt(p.c - p.n * {_Q.format(p='s.lat')}) / p.n * sin(p.n * radians(s.lon - p.lon0)) AS x,
       p.rho0 - p.a * sqrt(p.c - p.n * {_Q.format(p='s.lat')}) / p.n * cos(p.n * radians(s.lon - p.lon0)) AS y,
       s.lgr, s.n, s.lengthdistribution_keff AS corrected
FROM summary s, proj p
WHERE s.aphia IN {_KEFF_IN} AND s.lgr IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL"""
ORPHAN_RECORDS_SQL = _with(*_CUR) + f"""
SELECT 'fishstation' AS level, {_MK}, CAST(NULL AS BIGINT) AS serialnumber, CAST(NULL AS INTEGER) AS catchsampleid,
       count(*) AS n_rows
FROM cur_fs f WHERE NOT EXISTS (SELECT 1 FROM cur_m m WHERE m.survey_year = f.survey_year
  AND m.startyear = f.startyear AND m.platform = f.platform AND m.missionnumber = f.missionnumber)
GROUP BY {_MK}
UNION ALL
SELECT 'catchsample', {_TOW}, CAST(NULL AS INTEGER), count(*) FROM cur_cs c
WHERE NOT EXISTS (SELECT 1 FROM cur_fs f WHERE f.survey_year = c.survey_year AND f.startyear = c.startyear
  AND f.platform = c.platform AND f.missionnumber = c.missionnumber AND f.serialnumber = c.serialnumber)
GROUP BY {_TOW}
UNION ALL
SELECT 'individual', {_TOW}, catchsampleid, count(*) FROM cur_ind i
WHERE NOT EXISTS (SELECT 1 FROM cur_cs c WHERE c.survey_year = i.survey_year AND c.startyear = i.startyear
  AND c.platform = i.platform AND c.missionnumber = i.missionnumber AND c.serialnumber = i.serialnumber
  AND c.catchsampleid = i.catchsampleid)
GROUP BY {_TOW}, catchsampleid"""
NORMALIZED_MANIFEST_SQL = """
SELECT survey_year, cruise, ship,
       CASE WHEN regexp_replace(ship, '\\s+\\([0-9]+\\)', '', 'g') = 'G.O. Sars' THEN 'G.O.Sars'
            ELSE regexp_replace(ship, '\\s+\\([0-9]+\\)', '', 'g') END AS ship_name,
       snapshot
FROM cruise_manifest"""
_cte("grid_meta", """
    SELECT (SELECT sum(CASE WHEN ring = 0 THEN a ELSE -a END) FROM (
              SELECT polygon_order, ring, abs(sum(x1 * y2 - x2 * y1)) / 2 AS a FROM edges
              GROUP BY polygon_order, ring)) AS area,
           min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM stratum_vertex""")
_cte("grid_pts", """
    SELECT row_number() OVER () AS gid, x, y FROM (
      SELECT g.min_x + sqrt(g.area / 10000) / 2 + i * sqrt(g.area / 10000) AS x,
             g.min_y + sqrt(g.area / 10000) / 2 + j * sqrt(g.area / 10000) AS y, g.max_x, g.max_y
      FROM grid_meta g, range(0, 400) ri(i), range(0, 400) rj(j))
    WHERE x <= max_x AND y <= max_y""")
_cte("grid_rings", _pip("grid_pts", "gid"))
_cte("grid_cover", _cover("grid_rings", "gid"))
PREDICTION_GRID_SQL = _with("edges", "grid_meta", "grid_pts", "grid_rings", "grid_cover") + """
SELECT p.x, p.y, c.stratum FROM grid_pts p JOIN grid_cover c USING (gid)"""

TOW_INFLUENCE_SQL = _with(*_IDX) + f""", published AS ({_indices("raised")}),
placed AS (SELECT t.*, coalesce(c.coverage, 0) AS area FROM totals t LEFT JOIN coverage c USING (survey_year, stratum)
           WHERE stratum IS NOT NULL),
others AS (
  SELECT a.*, coalesce(avg(b.density), 0) AS d, coalesce(avg(b.biomass), 0) AS b
  FROM placed a LEFT JOIN placed b ON a.survey_year = b.survey_year AND a.stratum = b.stratum AND a."group" = b."group"
    AND (a.startyear, a.platform, a.missionnumber, a.serialnumber) <> (b.startyear, b.platform, b.missionnumber, b.serialnumber)
  GROUP BY ALL),
means_of AS (SELECT survey_year, stratum, "group", avg(density) AS md, avg(biomass) AS mb FROM placed GROUP BY ALL)
SELECT {_TOW}, stratum, "group", o.group_order, density, abundance, abundance + area * (d - md) / 1000000 AS abundance_without,
       p.biomass, p.biomass + area * (b - mb) / 1000000 AS biomass_without
FROM others o JOIN means_of USING (survey_year, stratum, "group") JOIN published p USING (survey_year, "group")"""
DISTRIBUTION_SHIFT_SQL = _with(*_IDX) + f""", published AS ({_indices("raised")}),
weighed AS (
  SELECT t.survey_year, t."group", p.x, p.y,
         t.density * coalesce(c.coverage, 0) / count(*) OVER (PARTITION BY t.survey_year, t.stratum, t."group") AS w
  FROM totals t JOIN (SELECT DISTINCT {_TOW}, stratum, x, y FROM tows) p USING ({_TOW}, stratum)
  LEFT JOIN coverage c USING (survey_year, stratum)),
centre AS (SELECT survey_year, "group", sum(w * x) / sum(w) AS cx, sum(w * y) / sum(w) AS cy
           FROM weighed GROUP BY ALL HAVING sum(w) <> 0),
spread AS (SELECT survey_year, "group", cx, cy, sqrt(sum(w * ((x - cx) ** 2 + (y - cy) ** 2)) / sum(w)) AS spread
           FROM weighed JOIN centre USING (survey_year, "group") GROUP BY ALL),
moved AS (SELECT *, lag(survey_year) OVER g AS py, lag(cx) OVER g AS px, lag(cy) OVER g AS pyy
          FROM spread JOIN published USING (survey_year, "group") WINDOW g AS (PARTITION BY "group" ORDER BY survey_year))
SELECT survey_year, "group", published.group_order, cx AS centre_x, cy AS centre_y, spread, py AS previous_year,
       sqrt((cx - px) ** 2 + (cy - pyy) ** 2) AS shift
FROM published LEFT JOIN moved USING (survey_year, "group")"""
ABUNDANCE_AT_LENGTH_SQL = _with(*_LEN, "grp", "assign", "totals", "means", "coverage") + f"""
SELECT s.survey_year, s.aphia, s.lgr, min(s.lengthgroup) AS lengthgroup,
       coalesce(sum(c.coverage * {_dens('lengthdistribution')} / m.n_tows), 0) / 1000000 AS abundance,
       coalesce(sum(c.coverage * {_dens('lengthdistribution_keff')} / m.n_tows), 0) / 1000000 AS abundance_keff
FROM summary s LEFT JOIN coverage c USING (survey_year, stratum)
LEFT JOIN (SELECT DISTINCT survey_year, stratum, n_tows FROM means) m USING (survey_year, stratum)
WHERE aphia IN {_KEFF_IN} AND lgr IS NOT NULL GROUP BY ALL"""
FISH_CONDITION_SQL = _with(*_LEN) + """, weighed AS (
  SELECT c.survey_year, d.aphia, c.length, c.individualweight AS w
  FROM cur_ind c
  JOIN id_map i ON (i.survey_year, i.startyear, i.platform, i.missionnumber, i.serialnumber, i.original_catchsampleid)
                 = (c.survey_year, c.startyear, c.platform, c.missionnumber, c.serialnumber, c.catchsampleid)
  JOIN dens d ON (d.survey_year, d.startyear, d.platform, d.missionnumber, d.serialnumber, d.catchsampleid)
               = (i.survey_year, i.startyear, i.platform, i.missionnumber, i.serialnumber, i.surviving)
  WHERE d.aphia IS NOT NULL AND c.length > 0 AND c.individualweight > 0),
line AS (
  SELECT aphia, CASE WHEN min(length) < max(length) THEN regr_slope(log10(w), log10(length)) END AS slope,
         CASE WHEN min(length) < max(length) THEN regr_intercept(log10(w), log10(length)) END AS intercept
  FROM weighed GROUP BY ALL)
SELECT survey_year, aphia, count(*) AS n_fish, slope, intercept, avg(w / 10 ** (intercept + slope * log10(length))) AS condition
FROM weighed JOIN line USING (aphia) GROUP BY ALL"""

_cte("file_pairs", f"""
    SELECT * FROM (SELECT {_MK}, lag(source_file) OVER (PARTITION BY {_MK} ORDER BY source_file) AS old_file,
                          source_file AS new_file
                   FROM (SELECT DISTINCT {_MK}, source_file FROM mission)) WHERE old_file IS NOT NULL""")
_cte("file_sides", """
    SELECT *, new_file AS source_file, true AS newer FROM file_pairs
    UNION ALL SELECT *, old_file, false FROM file_pairs""")


def _changes(level: str, fields: list, key: list[str]) -> str:
    """Changed records of a level: the distinct values of each column under a key, old against new."""
    columns = sorted(["missiontype"] + [name for name, _, is_key in fields if not is_key])
    sets = ", ".join(f"""list_sort(list(DISTINCT coalesce("{c}"::VARCHAR, '<null>'))) AS "{c}" """ for c in columns)
    keys = ", ".join([_MK, *key, "old_file", "new_file"])
    held = f"""(SELECT {keys}, newer, {sets} FROM {level} JOIN file_sides USING ({_MK}, source_file) GROUP BY ALL)"""
    changed = ", ".join(f"""CASE WHEN o."{c}" <> n."{c}" THEN '{c}' END""" for c in columns)
    nulls = ", ".join((k if k in key else f"CAST(NULL AS INTEGER) AS {k}") for k in ("serialnumber", "catchsampleid", "specimenid"))
    return f"""SELECT {_MK}, old_file, new_file, '{level}' AS level, {nulls}, change,
           CASE WHEN change = 'changed' THEN changed_columns ELSE [] END AS changed_columns
    FROM (SELECT *, CASE WHEN o.newer IS NULL THEN 'added' WHEN n.newer IS NULL THEN 'removed' ELSE 'changed' END AS change,
                 list_filter([{changed}], lambda c: c IS NOT NULL) AS changed_columns
          FROM (FROM {held} WHERE NOT newer) o FULL JOIN (FROM {held} WHERE newer) n USING ({keys}))
    WHERE change <> 'changed' OR len(changed_columns) > 0"""


SNAPSHOT_CHANGES_SQL = _with("file_pairs", "file_sides") + " UNION ALL ".join([
    _changes("fishstation", FISHSTATION_FIELDS, ["serialnumber"]),
    _changes("catchsample", CATCHSAMPLE_FIELDS, ["serialnumber", "catchsampleid"]),
    _changes("individual", INDIVIDUAL_FIELDS, ["serialnumber", "catchsampleid", "specimenid"])])


def all_sql() -> dict[str, str]:
    """Report name -> reference SQL."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}
