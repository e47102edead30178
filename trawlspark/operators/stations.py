"""Tow (fishing station) selection, midpoints and depth layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawlspark import defaults
from trawlspark.defaults import MISSION_KEY
from trawlspark.functions.columns import depth_layers


def station_filter(station_types=None, gears=None, gear_conditions=None, sample_qualities=None):
    """Predicate of tows fit for the index (codes compared as text)."""
    station_types = defaults.STATION_TYPES if station_types is None else station_types
    gears = defaults.GEARS if gears is None else gears
    gear_conditions = defaults.GEAR_CONDITIONS if gear_conditions is None else gear_conditions
    sample_qualities = defaults.SAMPLE_QUALITIES if sample_qualities is None else sample_qualities
    return ((F.col("stationtype").isNull() | F.col("stationtype").isin(*station_types))
            & F.col("gear").isin(*gears)
            & F.col("gearcondition").isin(*gear_conditions)
            & F.col("samplequality").isin(*sample_qualities))


def tow_midpoint(df: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``: the mean of start and end, the end defaulting to the start."""
    return df.withColumns({
        "lat": (F.col("latitudestart") + F.coalesce("latitudeend", "latitudestart")) / 2,
        "lon": (F.col("longitudestart") + F.coalesce("longitudeend", "longitudestart")) / 2,
    })


def valid_tows(stations: DataFrame, missions: DataFrame, **filter_args) -> DataFrame:
    """Current tows passing the station filter, with cruise attributes and midpoint.

    Inner join to the current mission row of each tow; a repeated tow row
    stays repeated.
    """
    kept = stations.where(station_filter(**filter_args))
    m = missions.select(*MISSION_KEY, "platformname", "cruise")
    return tow_midpoint(kept.join(m, on=MISSION_KEY, how="inner"))


def with_depth_layers(df: DataFrame) -> DataFrame:
    """Add ``layers`` (recorded count, else derived from the maximum depth) and ``from_code``."""
    return df.withColumns({
        "layers": F.coalesce(F.col("fishingdepthcount"), depth_layers("fishingdepthmax")),
        "from_code": F.col("fishingdepthcount").isNull(),
    })
