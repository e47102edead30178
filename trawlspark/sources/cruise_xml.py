"""Reading cruise files: nested survey XML into the four flat survey levels.

A cruise file holds ``missions/mission/fishstation/catchsample/individual``;
each level's key fields are attributes, and its other fields are child elements
that stand before the records below it.  Files come from a folder, where their
paths end in ``YEAR/input/biotic/<file>.xml``, or as a table of paths and texts.

A text is cut where a record of any level begins, so each piece is one record
without those below it, and is parsed on its own.  Neighbouring pieces form
blocks.  A file's blocks are read, parsed and numbered in different tasks; only
each block's record counts and last parents are put in order for the whole
file.  One large file, or one large haul, thus never fills a single task.

``row_order`` numbers a level's records within their file from 0, in the order
in which they stand there.  Comments must not hold whole records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawlspark.session import shared_dir

_S, _I, _L, _D, _DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()

# Fields of each level: (name, type, is_attribute).
MISSION_FIELDS = [("startyear", _I, True), ("platform", _S, True), ("missionnumber", _I, True),
                  ("missiontype", _S, True), ("platformname", _S, False), ("cruise", _S, False)]
FISHSTATION_FIELDS = [("serialnumber", _L, True)] + [
    (n, t, False) for n, t in [
        ("nation", _S), ("catchplatform", _S), ("station", _I), ("fixedstation", _S),
        ("stationstartdate", _DT), ("stationstarttime", _S), ("stationstopdate", _DT),
        ("stationstoptime", _S), ("stationtype", _S), ("latitudestart", _D), ("longitudestart", _D),
        ("latitudeend", _D), ("longitudeend", _D), ("system", _S), ("area", _S), ("location", _S),
        ("bottomdepthstart", _D), ("bottomdepthstop", _D), ("bottomdepthmean", _D),
        ("fishingdepthstart", _D), ("fishingdepthstop", _D), ("fishingdepthcount", _I),
        ("fishingdepthmax", _D), ("fishingdepthmin", _D), ("fishingdepthmean", _D),
        ("fishingdepthtemperature", _D), ("gearno", _I), ("sweeplength", _D), ("gear", _S),
        ("gearcount", _I), ("direction", _D), ("gearflow", _D), ("vesselspeed", _D),
        ("logstart", _D), ("logstop", _D), ("distance", _D), ("gearcondition", _S),
        ("samplequality", _S)]]
CATCHSAMPLE_FIELDS = [("catchsampleid", _I, True)] + [
    (n, t, False) for n, t in [
        ("commonname", _S), ("catchcategory", _S), ("catchpartnumber", _L), ("aphia", _S),
        ("scientificname", _S), ("identification", _S), ("foreignobject", _S), ("sampletype", _S),
        ("group", _S), ("conservation", _S), ("catchproducttype", _S), ("raisingfactor", _D),
        ("catchweight", _D), ("catchvolume", _D), ("catchcount", _L), ("abundancecategory", _S),
        ("sampleproducttype", _S), ("lengthmeasurement", _S), ("lengthsampleweight", _D),
        ("lengthsamplevolume", _D), ("lengthsamplecount", _L), ("specimensamplecount", _L),
        ("agesamplecount", _L)]]
INDIVIDUAL_FIELDS = [("specimenid", _I, True)] + [
    (n, t, False) for n, t in [
        ("individualproducttype", _S), ("individualweight", _D), ("individualvolume", _D),
        ("lengthresolution", _S), ("length", _D)]]

LEVELS = {"mission": MISSION_FIELDS, "fishstation": FISHSTATION_FIELDS, "catchsample": CATCHSAMPLE_FIELDS,
          "individual": INDIVIDUAL_FIELDS}
#: Key fields that the records below a level carry.
PARENT_KEYS = {"mission": ["startyear", "platform", "missionnumber", "missiontype"], "fishstation": ["serialnumber"],
               "catchsample": ["catchsampleid"]}

ATTRIBUTE_PREFIX = "_"
#: Stored texts are numbered in blocks of so many records.
BLOCK_RECORDS = 20_000
_RECORD = f"<({'|'.join(LEVELS)})(?=[\\s/>])"
_RECORD_END = f"</(?:{'|'.join(LEVELS)})\\s*>"


def level_schema(level: str) -> T.StructType:
    """Schema of one record without those below it."""
    return T.StructType([T.StructField((ATTRIBUTE_PREFIX if attr else "") + n, t) for n, t, attr in LEVELS[level]])


def _fields(level: str) -> list:
    return [F.col(f"{level}.{(ATTRIBUTE_PREFIX if attr else '')}{n}").alias(n) for n, _, attr in LEVELS[level]]


def read_cruise_files(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four survey levels of every cruise file under ``root``.

    Large files are read in several tasks, each from one fish's end to another's.
    """
    shared_dir(spark)
    texts = spark.read.text(root, lineSep="</individual>", recursiveFileLookup=True, pathGlobFilter="*.xml").select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    return _levels(texts.select(
        F.regexp_extract(F.expr("try_url_decode(_path)"), r"(\d{4}/input/biotic/[^/]+\.xml)$", 1).alias("source_file"),
        "block", "place", F.posexplode(F.split("value", f"(?={_RECORD})")).alias("part", "text")))


def cruise_levels(files: DataFrame) -> dict[str, DataFrame]:
    """The four survey levels of cruise files given as ``source_file`` and ``xml``.

    Missing and empty elements are null, and elements that the levels lack are
    ignored.
    """
    shared_dir(files.sparkSession)
    pieces = files.select("source_file", F.posexplode(F.split("xml", f"(?={_RECORD})")).alias("part", "text"))
    return _levels(pieces.select("source_file", F.floor(F.col("part") / BLOCK_RECORDS).alias("block"),
                                 F.lit(0).alias("place"), "part", "text"))


def _parsed(pieces: DataFrame) -> DataFrame:
    """One row per record, with its fields in the column named after its level."""
    options = {"attributePrefix": ATTRIBUTE_PREFIX, "ignoreSurroundingSpaces": "false"}
    own = F.regexp_replace(F.split("text", _RECORD_END, 2)[0], r"""^(<(?:[^>"']|"[^"]*"|'[^']*')*?)/>""", "$1>")
    records = (pieces.repartition("source_file", "block")
               .withColumn("level", F.regexp_extract("text", f"^{_RECORD}", 1)).where("level != ''")
               .withColumn("text", F.concat(own, F.lit("</"), "level", F.lit(">"))))
    return records.select("source_file", "block", "place", "part", "level", *(
        F.when(F.col("level") == level, F.from_xml("text", level_schema(level), options)).alias(level)
        for level in LEVELS))


def _numbered(records: DataFrame) -> DataFrame:
    """Add ``row_order`` and the keys of the records above.

    Records are counted within their block; what earlier blocks of the file
    hold is summed up in one row per block.
    """
    keys = {level: F.when(F.col("level") == level, F.struct(*(
        F.col(f"{level}.{ATTRIBUTE_PREFIX}{name}").alias(name) for name in names))) for level, names in PARENT_KEYS.items()}
    order = F.struct("place", "part")
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = records.groupBy("source_file", "block").agg(
        *(F.count_if(F.col("level") == level).alias(f"n_{level}") for level in LEVELS),
        *(F.max_by(key, F.when(key.isNotNull(), order)).alias(f"last_{level}") for level, key in keys.items()))
    blocks = blocks.select(
        "source_file", "block",
        F.create_map(*(c for level in LEVELS for c in (
            F.lit(level), F.coalesce(F.sum(f"n_{level}").over(earlier), F.lit(0))))).alias("before"),
        *(F.last(f"last_{level}", ignorenulls=True).over(earlier).alias(f"last_{level}") for level in keys))
    so_far = Window.partitionBy("source_file", "block").orderBy("place", "part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_level = Window.partitionBy("source_file", "block", "level").orderBy("place", "part")
    found = records.select("*", *(F.last(key, ignorenulls=True).over(so_far).alias(f"in_{level}")
                                  for level, key in keys.items()))
    found = found.withColumn("number", F.row_number().over(same_level)).join(blocks, ["source_file", "block"])
    return found.select(
        "source_file", F.substring("source_file", 1, 4).cast("int").alias("survey_year"), "level", *LEVELS,
        (F.col("before")[F.col("level")] + F.col("number") - 1).alias("row_order"),
        *(F.coalesce(f"in_{level}", f"last_{level}").alias(f"in_{level}") for level in keys))


def _levels(pieces: DataFrame) -> dict[str, DataFrame]:
    records = _numbered(_parsed(pieces).checkpoint()).checkpoint()
    mission = [f"in_mission.{name}" for name in PARENT_KEYS["mission"][:3]]
    above = {"mission": [], "fishstation": mission, "catchsample": [*mission, "in_fishstation.serialnumber"],
             "individual": [*mission, "in_fishstation.serialnumber", "in_catchsample.catchsampleid"]}
    return {level: records.where(F.col("level") == level).select(
        *above[level], *_fields(level), "survey_year", *(["in_mission.missiontype"] if above[level] else []),
        "source_file", "row_order") for level in LEVELS}


def level_records(levels: dict[str, DataFrame]) -> DataFrame:
    """All levels as one table: level, file, keys, position, and the other fields as JSON."""
    keys = {"survey_year": "int", "source_file": "string", "startyear": "int", "platform": "string",
            "missionnumber": "int", "serialnumber": "long", "catchsampleid": "int", "specimenid": "int",
            "row_order": "long"}
    out = None
    for name, df in levels.items():
        rest = [c for c in df.columns if c not in keys]
        part = df.select(F.lit(name).alias("level"),
                         *((F.col(k) if k in df.columns else F.lit(None)).cast(t).alias(k) for k, t in keys.items()),
                         F.to_json(F.struct(*rest)).alias("fields"))
        out = part if out is None else out.unionByName(part)
    return out
