"""Report jobs: one function per published table, each taking ``(spark, store)``.

``store`` is a folder of survey tables (see ``SurveyTables``), or a ``Survey``
whose staged tables several reports shall share.  Every job
returns a DataFrame with the report's documented columns; nothing is
collected.  Jobs that write (exports, yearly reports) live in ``pipeline``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawlspark.defaults import CATCH_KEY, TOW_KEY
from trawlspark.operators import groups as G
from trawlspark.operators import lengths as L
from trawlspark.operators import quality as Q
from trawlspark.operators import spatial as S
from trawlspark.plans.survey import Survey


_SURVEYS: dict[tuple, Survey] = {}


def _fingerprint(store: str):
    """Names, sizes and modification times of a local store's files; None elsewhere."""
    if not os.path.isdir(store):
        return None
    out = []
    for folder, _, files in os.walk(store):
        for f in sorted(files):
            st = os.stat(os.path.join(folder, f))
            out.append((os.path.relpath(os.path.join(folder, f), store), st.st_size, st.st_mtime_ns))
    return tuple(sorted(out))


def _survey(spark: SparkSession, store: str | Survey, **kw) -> Survey:
    """The survey of a store, shared by all reports of one application.

    Reports over the same unchanged local folder reuse its staged intermediate
    tables; any change to the folder's files gives a fresh survey.  On other
    storage a caller shares them by passing one ``Survey`` as the store.
    """
    if isinstance(store, Survey):
        return store
    fp = None if kw else _fingerprint(store)
    if fp is None:
        return Survey.from_folder(spark, store, **kw)
    key = (spark.sparkContext.applicationId, os.path.abspath(store), fp)
    if key not in _SURVEYS:
        _SURVEYS[key] = Survey.from_folder(spark, store)
    return _SURVEYS[key]


# -- current files, names and codes ------------------------------------------------------
def current_survey_files(spark: SparkSession, store: str) -> DataFrame:
    """The cruise file every job reads, per cruise read from several snapshots."""
    return _survey(spark, store).chosen_files


def code_fix_rules(spark: SparkSession, store: str) -> DataFrame:
    """Effective species-code corrections."""
    return _survey(spark, store).code_rules


def recoded_catches(spark: SparkSession, store: str) -> DataFrame:
    """Current catch rows after code corrections."""
    return _survey(spark, store).recoded.select(
        *CATCH_KEY, "source_file", "row_order", "catchcategory", "aphia", "commonname")


def named_catches(spark: SparkSession, store: str) -> DataFrame:
    """Corrected catch rows with their scientific name."""
    return _survey(spark, store).named.select(
        *CATCH_KEY, "row_order", "aphia", "commonname", "scientificname")


def distinct_taxa(spark: SparkSession, store: str) -> DataFrame:
    """Species codes seen in current catches, as stored and after correction."""
    return _survey(spark, store).distinct_taxa


def unresolved_names(spark: SparkSession, store: str) -> DataFrame:
    """Catch rows left without a name, before and after corrections."""
    return _survey(spark, store).unresolved


def orphan_records(spark: SparkSession, store: str) -> DataFrame:
    """Current survey rows whose parent record is missing."""
    s = _survey(spark, store)
    return Q.orphan_records(s.mission, s.fishstation, s.catchsample, s.individual)


def snapshot_changes(spark: SparkSession, store: str) -> DataFrame:
    """Records that a newer snapshot of a cruise added, removed or changed."""
    return _survey(spark, store).snapshot_changes


# -- tows -------------------------------------------------------------------------------
def valid_tows(spark: SparkSession, store: str) -> DataFrame:
    """Tows fit for the index with cruise attributes, midpoint and stratum."""
    return _survey(spark, store).tows.select(
        *TOW_KEY, "platformname", "cruise", "station", "stationstartdate", "distance",
        "fishingdepthcount", "fishingdepthmax", "lat", "lon", "stratum")


def tow_depth_layers(spark: SparkSession, store: str) -> DataFrame:
    """Fishing depth layers of each valid tow."""
    return _survey(spark, store).tows.select(
        *TOW_KEY, "fishingdepthcount", "fishingdepthmax", "layers", "from_code")


def projected_tows(spark: SparkSession, store: str) -> DataFrame:
    """Valid tow midpoints in the strata's equal-area metres."""
    return _survey(spark, store).tows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select(*TOW_KEY, "lon", "lat", "x", "y")


def tow_strata(spark: SparkSession, store: str) -> DataFrame:
    """Stratum of each valid tow (first covering polygon)."""
    return _survey(spark, store).tows.select(*TOW_KEY, "x", "y", "stratum")


def unassigned_tows(spark: SparkSession, store: str) -> DataFrame:
    """Valid tows outside every stratum or without a position."""
    t = _survey(spark, store).tows.where(F.col("stratum").isNull())
    reason = F.when(F.col("latitudestart").isNull() | F.col("longitudestart").isNull(),
                    "no position").otherwise("outside")
    return t.select(*TOW_KEY, "lat", "lon", reason.alias("reason"))


def tow_map_layer(spark: SparkSession, store: str) -> DataFrame:
    """Data of the tow overview map."""
    return _survey(spark, store).tows.select(
        *TOW_KEY, "platformname", "lat", "lon", "x", "y", "stratum")


def survey_extent(spark: SparkSession, store: str) -> DataFrame:
    """Bounding box of each year's projected tows together with all strata."""
    s = _survey(spark, store)
    pts = s.tows.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    years = pts.groupBy("survey_year").agg(
        F.min("x").alias("tx0"), F.max("x").alias("tx1"),
        F.min("y").alias("ty0"), F.max("y").alias("ty1"))
    box = s.tables.stratum_vertex.agg(
        F.min("x").alias("vx0"), F.max("x").alias("vx1"),
        F.min("y").alias("vy0"), F.max("y").alias("vy1"))
    b = S.checked_rows(box, "strata box", 1)[0]

    def ext(f, t, v):
        return F.col(t) if b[v] is None else f(F.col(t), F.lit(b[v]))
    return years.select("survey_year",
                        ext(F.least, "tx0", "vx0").alias("min_x"),
                        ext(F.greatest, "tx1", "vx1").alias("max_x"),
                        ext(F.least, "ty0", "vy0").alias("min_y"),
                        ext(F.greatest, "ty1", "vy1").alias("max_y"))


# -- catches and density ------------------------------------------------------------------
def kept_catches(spark: SparkSession, store: str) -> DataFrame:
    """Named catches of valid tows in the fish, krill, amphipod and jellyfish groups."""
    return _survey(spark, store).kept.select(
        *CATCH_KEY, "row_order", "aphia", "scientificname", "group")


def imputed_catches(spark: SparkSession, store: str) -> DataFrame:
    """Kept catches with a missing count and weight filled from the length sample."""
    return _survey(spark, store).imputed.select(
        *CATCH_KEY, "row_order", "aphia", "catchcount", "catchweight",
        "lengthsamplecount", "lengthsampleweight")


def split_catch_keys(spark: SparkSession, store: str) -> DataFrame:
    """Species recorded as several parts in one tow."""
    return _survey(spark, store).split_keys.select(
        *TOW_KEY, "aphia", "n_parts", "first_catchsampleid")


def merged_catch_parts(spark: SparkSession, store: str) -> DataFrame:
    """One catch row per tow and species, with the tow's attributes."""
    return _survey(spark, store).merged.select(
        *TOW_KEY, "aphia", "catchsampleid", "scientificname", "group", "catchcount",
        "catchweight", "lengthsamplecount", "lengthsampleweight", "stratum", "distance",
        "fishingdepthcount", "fishingdepthmax")


def merge_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Per-year check that merging left one row per tow and species; a year that fails it stops the job."""
    return Q.reconciled(_survey(spark, store).reconciliation)


def depth_layer_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Merged catch rows removed by the depth-layer check."""
    return _survey(spark, store).depth_rejects.select(
        *TOW_KEY, "aphia", "layers", F.col("reject_reason").alias("reason"))


DENSITY_COLUMNS = [*TOW_KEY, "aphia", "catchsampleid", "scientificname", "stratum", "catchcount",
                   "catchweight", "distance", "layers", "density", "biomass"]


def tow_catch_density(spark: SparkSession, store: str) -> DataFrame:
    """Swept-area density and biomass per merged catch row."""
    return _survey(spark, store).density.select(*DENSITY_COLUMNS)


def missing_density(spark: SparkSession, store: str) -> DataFrame:
    """Density rows without a density, with the reason."""
    return Q.missing_density(_survey(spark, store).density)


def species_density_matrix(spark: SparkSession, store: str) -> DataFrame:
    """Tow x species density and biomass with zeros, in long form."""
    return G.species_density_matrix(_survey(spark, store).density)


def wide_tows(spark: SparkSession, store: str) -> DataFrame:
    """Tows with all their columns and arrays of their densities by species and by group."""
    return _survey(spark, store).wide_tows


# -- groups and indices -------------------------------------------------------------------
def catch_group_assignment(spark: SparkSession, store: str) -> DataFrame:
    """Density rows under every reporting group that lists them."""
    return _survey(spark, store).assigned.select(
        *CATCH_KEY, "aphia", "scientificname", "group", "group_order", "density", "biomass")


def tow_group_totals(spark: SparkSession, store: str) -> DataFrame:
    """Density and biomass of every group in every tow with a catch row."""
    return _survey(spark, store).tow_group_totals


def stratum_group_means(spark: SparkSession, store: str) -> DataFrame:
    """Mean density and biomass per stratum and group."""
    return _survey(spark, store).stratum_means.select(
        "survey_year", "stratum", "group", "group_order", "n_tows", "mean_density", "mean_biomass")


def coverage_by_year(spark: SparkSession, store: str) -> DataFrame:
    """Surveyed area per stratum and year."""
    return _survey(spark, store).coverage


def coverage_gaps(spark: SparkSession, store: str) -> DataFrame:
    """Unsurveyed strata, missing areas and unmatched stratum names."""
    s = _survey(spark, store)
    return Q.coverage_gaps(s.coverage, s.tables.stratum_area, s.tables.stratum_vertex)


def group_alias_overlaps(spark: SparkSession, store: str) -> DataFrame:
    """Aliases that belong to more than one reporting group."""
    return G.group_alias_overlaps(_survey(spark, store).tables.species_group)


def stratum_raised_indices(spark: SparkSession, store: str) -> DataFrame:
    """Stratum means raised by surveyed area."""
    return _survey(spark, store).raised


def survey_indices(spark: SparkSession, store: str) -> DataFrame:
    """Yearly abundance and biomass indices of the published groups."""
    return _survey(spark, store).indices


def index_precision(spark: SparkSession, store: str) -> DataFrame:
    """Standard error and coefficient of variation of every published index."""
    return _survey(spark, store).precision


def tow_influence(spark: SparkSession, store: str) -> DataFrame:
    """Every published index as it would be without each tow."""
    return _survey(spark, store).tow_influence


def distribution_shift(spark: SparkSession, store: str) -> DataFrame:
    """Centre, spread and movement of every published group."""
    return _survey(spark, store).distribution_shift


def survey_indices_with_empty_tows(spark: SparkSession, store: str) -> DataFrame:
    """Indices with tows lacking any kept catch counted as zeros."""
    return _survey(spark, store).indices_with_empty_tows


# -- lengths -----------------------------------------------------------------------------
def reparented_individuals(spark: SparkSession, store: str) -> DataFrame:
    """Fish attached to their merged, depth-checked catch."""
    return _survey(spark, store).fish.select(
        *CATCH_KEY, "original_catchsampleid", "specimenid", "length", "aphia", "scientificname",
        "stratum", "catchcount", "lengthsamplecount")


def individual_length_classes(spark: SparkSession, store: str) -> DataFrame:
    """Length class, label and efficiency factor of every attached fish."""
    return _survey(spark, store).fish_classes.select(
        *CATCH_KEY, "specimenid", "aphia", "length", "lgr", "lengthgroup", "keff")


def stratum_length_stats(spark: SparkSession, store: str) -> DataFrame:
    """Length statistics per stratum and species."""
    return L.length_stats(_survey(spark, store).length_counts,
                          ["survey_year", "stratum", "aphia", "scientificname"])


def survey_length_stats(spark: SparkSession, store: str) -> DataFrame:
    """Length statistics per species over the survey year."""
    return L.length_stats(_survey(spark, store).length_counts,
                          ["survey_year", "aphia", "scientificname"])


def length_class_summary(spark: SparkSession, store: str) -> DataFrame:
    """Per tow, species and length class: counts, proportion and raised numbers."""
    return _survey(spark, store).length_summary.select(
        *L.SUMMARY_KEY, "avg_length", "min_length", "max_length", "n", "proportion",
        "sum_keff", "lengthdistribution", "lengthdistribution_keff")


def corrected_tow_density(spark: SparkSession, store: str) -> DataFrame:
    """Density from the catch and from efficiency-corrected lengths, per tow and species."""
    return _survey(spark, store).corrected_density.select(
        *L.SUMMARY_TOW_KEY, "sumkeff", "density", "density_keff")


def length_frequency(spark: SparkSession, store: str) -> DataFrame:
    """Raised length frequencies per species and year, plain and corrected."""
    return _survey(spark, store).length_frequency


def length_class_order(spark: SparkSession, store: str) -> DataFrame:
    """Length classes of each year in numeric order."""
    return _survey(spark, store).length_class_order.select(
        "survey_year", "lgr", "lengthgroup", "class_order")


def length_class_matrix(spark: SparkSession, store: str) -> DataFrame:
    """Wide tow-and-species by length-class tables of the five length measures."""
    s = _survey(spark, store)
    return L.length_class_matrix(s.tow_lengths, s.length_class_order)


def length_frequency_table(spark: SparkSession, store: str) -> DataFrame:
    """Length frequencies transposed: classes as rows, species as columns."""
    return L.transpose_frequency(_survey(spark, store).length_frequency)


def abundance_at_length(spark: SparkSession, store: str) -> DataFrame:
    """Fish of each length class in the surveyed area, plain and corrected for the net."""
    return _survey(spark, store).abundance_at_length


def fish_condition(spark: SparkSession, store: str) -> DataFrame:
    """Weight of each year's fish against what their species usually weighs at that length."""
    return _survey(spark, store).fish_condition


# -- maps ----------------------------------------------------------------------------------
def density_map_layer(spark: SparkSession, store: str) -> DataFrame:
    """Corrected density per tow and species with position and decade class."""
    return _survey(spark, store).density_map


def length_map_layer(spark: SparkSession, store: str) -> DataFrame:
    """Measured and corrected numbers by tow position and length class."""
    return _survey(spark, store).length_map


# -- geometry ------------------------------------------------------------------------------
def strata_polygons(spark: SparkSession, store: str) -> DataFrame:
    """Stratum polygons assembled from vertex rows."""
    return S.strata_polygons(_survey(spark, store).tables.stratum_vertex)


def projection_parameters(spark: SparkSession, store: str) -> DataFrame:
    """Projection text and parameters of each layer metadata document."""
    return S.projection_parameters(_survey(spark, store).tables.layer_metadata)


def prediction_grid(spark: SparkSession, store: str) -> DataFrame:
    """Regular grid of about ten thousand points inside the strata."""
    s = _survey(spark, store)
    return S.prediction_grid(spark, s.tables.stratum_vertex, s.strata).select("x", "y", "stratum")


# -- geostatistics --------------------------------------------------------------------------
def _observations(s: Survey) -> DataFrame:
    """Kriging observations, checkpointed: every pairing and solving step rereads them."""
    from trawlspark.operators import geostats as GS
    from trawlspark.session import shared_dir
    shared_dir(s.spark)
    return GS.observations(s.corrected_density, s.projection).checkpoint(eager=True)


def empirical_variogram(spark: SparkSession, store: str) -> DataFrame:
    """Semivariance of log corrected density by distance band, per year and species."""
    from trawlspark.operators import geostats as GS
    v = GS.empirical_variogram(_observations(_survey(spark, store)))
    return v.select("survey_year", "aphia", "band", "np", "dist", "gamma")


def _band_table(obs: DataFrame) -> DataFrame:
    """Empirical variogram, checkpointed: both fitting passes reread it.

    It holds one row per group and band, so it stays small at any data size.
    """
    from trawlspark.operators import geostats as GS
    return GS.empirical_variogram(obs).checkpoint(eager=True)


def fitted_variograms(spark: SparkSession, store: str) -> DataFrame:
    """Variogram model, nugget, sill and range per year and species."""
    from trawlspark.operators import geostats as GS
    return GS.fit_variograms(_band_table(_observations(_survey(spark, store))))


def kriged_density_grid(spark: SparkSession, store: str) -> DataFrame:
    """Kriged log10 corrected density on the prediction grid, with a per-species status."""
    from trawlspark.operators import geostats as GS
    s = _survey(spark, store)
    obs = _observations(s)
    fits = GS.fit_variograms(_band_table(obs))
    spec = S.grid_spec(s.tables.stratum_vertex)
    if spec is None:
        raise ValueError("the strata have no area to put a prediction grid on")
    return GS.krige(obs, fits, lambda groups: S.lattice(groups, spec, s.strata), groups=s.corrected_density)


def kriging_cross_validation(spark: SparkSession, store: str) -> DataFrame:
    """Every observed tow of a kriged species, predicted from all the others."""
    from trawlspark.operators import geostats as GS
    obs = _observations(_survey(spark, store))
    return GS.cross_validation(obs, GS.fit_variograms(_band_table(obs)).checkpoint(eager=True))


# -- cruise files ----------------------------------------------------------------------------
def cruise_file_records(spark: SparkSession, store: str) -> DataFrame:
    """Every record of the stored cruise files with its level, keys and position."""
    from trawlspark.sources import cruise_xml as X
    return X.level_records(X.cruise_levels(spark.read.parquet(os.path.join(store, "cruise_files.parquet"))))


def late_cruise_impact(spark: SparkSession, store: str) -> DataFrame:
    """The published indices before and after the stored cruise files are taken into the survey."""
    from trawlspark.plans.late import late_cruise_impact
    from trawlspark.sources import cruise_xml as X
    files = spark.read.parquet(os.path.join(store, "cruise_files.parquet"))
    return late_cruise_impact(_survey(spark, store).tables, X.cruise_levels(files))


# -- catalogue and manifest ------------------------------------------------------------------
def normalized_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Manifest rows with ship names cleaned for the catalogue."""
    from trawlspark.sources import catalog as CT
    return CT.normalized_manifest(_survey(spark, store).tables.cruise_manifest)


def catalog_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Cruise paths and snapshot times from stored catalogue answers."""
    from trawlspark.sources import catalog as CT
    return CT.catalog_snapshots(_survey(spark, store).tables.catalog_response)


def latest_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """Snapshot chosen for every manifest cruise."""
    from trawlspark.sources import catalog as CT
    t = _survey(spark, store).tables
    return CT.latest_snapshot(t.cruise_manifest, CT.catalog_snapshots(t.catalog_response))


def snapshot_download_plan(spark: SparkSession, store: str) -> DataFrame:
    """File to fetch per manifest cruise and whether it is already stored."""
    from trawlspark.sources import catalog as CT
    t = _survey(spark, store).tables
    latest = CT.latest_snapshot(t.cruise_manifest, CT.catalog_snapshots(t.catalog_response))
    return CT.snapshot_download_plan(latest, t.mission)


def taxa_refresh(spark: SparkSession, store: str) -> DataFrame:
    """Taxon cache extended by registry entries for codes seen in catches."""
    from trawlspark.operators import taxonomy as TX
    s = _survey(spark, store)
    return TX.refresh_taxa(s.distinct_taxa, s.tables.taxon)
