"""What moves an index: single tows, late files, places and lengths, on rows worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from trawlspark.operators.distribution import distribution_shift
from trawlspark.operators.indices import tow_influence
from trawlspark.operators.lengths import fish_condition
from trawlspark.plans.survey import Survey

TOW = "survey_year int, startyear int, platform string, missionnumber int, serialnumber long"


def totals(spark, rows):
    """Made-up group totals of tows, given as year, tow, stratum and density; biomass is half the density."""
    return spark.createDataFrame([(y, y, "A", 1, s, stratum, "Cod", 1, d, d / 2) for y, s, stratum, d in rows],
                                 TOW + ", stratum string, group string, group_order int, density double, biomass double")


@pytest.fixture(scope="module")
def coverage(spark):
    return spark.createDataFrame([("N", 2019, 2e6), ("S", 2019, 1e6), ("N", 2021, 1e6), ("S", 2021, None)],
                                 "stratum string, survey_year int, coverage double")


def test_indices_without_each_tow(spark, coverage):
    t = totals(spark, [(2019, 1, "N", 1.0), (2019, 2, "N", 5.0), (2019, 3, "S", 7.0), (2019, 4, "X", 9.0), (2019, 5, None, 9.0)])
    indices = spark.createDataFrame([(2019, "Cod", 13.0, 6.5)], "survey_year int, group string, abundance double, biomass double")
    got = {r.serialnumber: (r.abundance_without, r.biomass_without) for r in tow_influence(indices, t, coverage).collect()}
    assert got == {1: (17.0, 8.5), 2: (9.0, 4.5), 3: (6.0, 3.0), 4: (13.0, 6.5)}


def test_centres_and_their_way(spark, coverage):
    """In 2020 the group has no area and so no centre; 2021 is compared with 2019."""
    t = totals(spark, [(2019, 1, "N", 3.0), (2019, 2, "N", 1.0), (2019, 3, "S", 4.0), (2020, 1, "N", 5.0), (2021, 1, "N", 2.0), (2021, 2, "S", 9.0)])
    places = {1: (0.0, 0.0), 2: (4000.0, 0.0), 3: (0.0, 3000.0)}
    tows = t.select(*TOW.replace(",", "").split()[::2], "stratum").withColumns({
        c: F.create_map(*[F.lit(v) for s, at in places.items() for v in (s, at[i])])[F.col("serialnumber").cast("int")]
        for i, c in enumerate("xy")})
    indices = t.select("survey_year", "group", "group_order").distinct()
    first, none, last = distribution_shift(indices, t, tows, coverage).orderBy("survey_year").collect()
    # Weights in 2019 are 3, 1 and 4.
    assert first[3:5] == pytest.approx((500.0, 1500.0)) and first[6:] == (None, None)
    spread = math.sqrt((3 * (500 ** 2 + 1500 ** 2) + 3500 ** 2 + 1500 ** 2 + 4 * (500 ** 2 + 1500 ** 2)) / 8)
    assert first.spread == pytest.approx(spread)
    assert none[3:] == (None,) * 5
    assert last[3:] == pytest.approx((0.0, 0.0, 0.0, 2019, math.hypot(500, 1500)))


def test_fish_on_a_line_have_condition_one(spark):
    rows = [(2019 + i % 2, 2019 + i % 2, "A", 1, 1, i % 3, n, 8 * n ** 3.0) for i, n in enumerate([0.1, 0.2, 0.4, 0.5, 0.5])]
    rows += [(2019, 2019, "A", 1, 1, 7, 0.3, 1.0), (2019, 2019, "A", 1, 1, 0, 0.3, None), (2019, 2019, "A", 1, 1, 0, 0.0, 1.0)]
    fish = spark.createDataFrame(rows, TOW + ", catchsampleid int, length double, individualweight double")
    parts = fish.select(*fish.columns[:5], F.col("catchsampleid").alias("original_catchsampleid"),
                        F.when(F.col("catchsampleid") == 7, "2").otherwise("1").alias("aphia")).distinct()
    got = {(r.aphia, r.survey_year): r[2:] for r in fish_condition(fish, parts).collect()}
    assert got["1", 2019] == pytest.approx((3, 3.0, math.log10(8), 1.0))
    assert got["1", 2020] == pytest.approx((2, 3.0, math.log10(8), 1.0))
    assert got["2", 2019] == (1, None, None, None)
