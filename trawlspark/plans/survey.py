"""The survey method as one lazily composed Spark plan.

``Survey`` wires the operators together.  Each attribute is a DataFrame
built on first use from the ones before it, so any report, or all of them,
can be requested and Spark sees the shared sub-plans.  All survey years are
processed together: ``survey_year`` is part of every key, and nothing loops
over years on the driver.

Order matters and follows the method: codes are corrected before catches are
filtered, counts imputed before parts are merged, parts merged before
densities are computed.
"""

from __future__ import annotations

import logging
import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trawlspark.defaults import KEFF_SPECIES, MISSION_KEY, TOW_KEY
from trawlspark.functions.columns import decade_class
from trawlspark.operators import catches as C
from trawlspark.operators import distribution as D
from trawlspark.operators import groups as G
from trawlspark.operators import indices as I
from trawlspark.operators import lengths as L
from trawlspark.operators import quality as Q
from trawlspark.operators import snapshots as SN
from trawlspark.operators import spatial as S
from trawlspark.operators import stations as ST
from trawlspark.operators import taxonomy as T
from trawlspark.operators import wide as W
from trawlspark.operators.currency import current_rows, current_survey_files
from trawlspark.session import shared_dir
from trawlspark.sources.cruise_xml import FISHSTATION_FIELDS
from trawlspark.sources.tables import SurveyTables
from trawlspark.sources.writers import write_by_year

# Tow attributes carried on every catch row after the tow join.
TOW_ATTRIBUTES = ["platformname", "cruise", "station", "stationstartdate", "stationstarttime",
                  "stationstopdate", "stationstoptime", "distance", "fishingdepthcount",
                  "fishingdepthmax", "lat", "lon", "stratum"]
# What the reports use of a catch part; its other columns aren't carried through the merge.
PART_COLUMNS = [*TOW_KEY, "aphia", "catchsampleid", "row_order", "commonname", "scientificname", "group",
                "catchcount", "catchweight", "lengthsamplecount", "lengthsampleweight"]


log = logging.getLogger(__name__)


class Survey:
    """All derived tables of a survey store.

    ``year`` restricts every level to one survey year (read with a pushed-down
    filter).  ``cruises`` is an optional DataFrame of ``(survey_year, cruise)``
    that restricts the survey to those cruises' missions, as their current files name them.
    """

    def __init__(self, tables: SurveyTables, year: int | None = None,
                 cruises: DataFrame | None = None, staged: bool = True):
        self.tables = tables
        self.spark = tables.spark
        self.year = year
        self.cruises = cruises
        self.staged = staged
        self._stage_root: str | None = None

    def _stage(self, df: DataFrame, name: str, by_year: bool = False) -> DataFrame:
        """Materialise a shared intermediate table in the shared folder.

        Tows, kept catches, merged catches, densities and length summaries feed
        many reports.  Staging writes each once as Parquet and reads it back:
        the work is done once, the lineage is cut (a lost executor rereads the
        staged files instead of recomputing from the raw scans), downstream
        plans stay small and their scans get column pruning and pushdown.
        A table stored ``by_year`` has a folder per year, so that a job for one
        year reads nothing else.
        """
        if not self.staged:
            return df
        if self._stage_root is None:
            self._stage_root = os.path.join(shared_dir(self.spark), f"stage-{uuid.uuid4().hex}")
        path = os.path.join(self._stage_root, name)
        if by_year:
            write_by_year(df, path)
            return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @classmethod
    def from_folder(cls, spark, root: str, **kwargs) -> "Survey":
        return cls(SurveyTables.from_folder(spark, root), **kwargs)

    # -- raw levels ---------------------------------------------------------------
    def _level(self, name: str) -> DataFrame:
        df = self.tables.table(name)
        if self.year is not None:
            df = df.where(F.col("survey_year") == F.lit(int(self.year)))
        return df

    @cached_property
    def mission_rows(self) -> DataFrame:
        return self._level("mission")

    @cached_property
    def chosen_files(self) -> DataFrame:
        """One row per cruise; staged because every level's current rows depend on it."""
        chosen = current_survey_files(self.mission_rows)
        if self.cruises is not None:
            listed = current_rows(self.mission_rows, chosen).join(
                self.cruises.select("survey_year", "cruise").distinct(), ["survey_year", "cruise"], "left_semi")
            chosen = chosen.join(listed.select(*MISSION_KEY).distinct(), MISSION_KEY, "left_semi")
        return self._stage(chosen, "current_files")

    @cached_property
    def mission(self) -> DataFrame:
        return current_rows(self.mission_rows, self.chosen_files)

    @cached_property
    def fishstation(self) -> DataFrame:
        return current_rows(self._level("fishstation"), self.chosen_files)

    @cached_property
    def catchsample(self) -> DataFrame:
        return current_rows(self._level("catchsample"), self.chosen_files)

    @cached_property
    def individual(self) -> DataFrame:
        return current_rows(self._level("individual"), self.chosen_files)

    @cached_property
    def snapshot_changes(self) -> DataFrame:
        """What each newer file of a cruise changed, over all files and not only the current ones."""
        return SN.snapshot_changes(self.chosen_files, {level: self._level(level) for level in SN.RECORD_KEYS})

    # -- rules and geometry ----------------------------------------------------------
    @cached_property
    def code_rules(self) -> DataFrame:
        return T.code_fix_rules(self.tables.code_fix)

    @cached_property
    def projection(self):
        return S.layer_projection(self.tables.layer_metadata)

    @cached_property
    def strata(self) -> S.StrataIndex:
        return S.StrataIndex(self.tables.stratum_vertex)

    @cached_property
    def groups(self) -> list[tuple[str, int]]:
        return G.group_dimension(self.tables.species_group)

    @cached_property
    def coverage(self) -> DataFrame:
        return I.coverage_by_year(self.tables.stratum_area)

    # -- names -----------------------------------------------------------------------
    @cached_property
    def raw_named(self) -> DataFrame:
        """Catches named from the stored code, before any correction."""
        return T.attach_scientific_names(self.catchsample, self.tables.taxon)

    @cached_property
    def recoded(self) -> DataFrame:
        return T.recode_catches(self.catchsample, self.code_rules)

    @cached_property
    def named(self) -> DataFrame:
        return T.attach_scientific_names(self.recoded, self.tables.taxon)

    @cached_property
    def distinct_taxa(self) -> DataFrame:
        return T.distinct_taxa(self.catchsample, self.recoded)

    @cached_property
    def raw_levels(self) -> dict[str, DataFrame]:
        """The four levels as read, catches named from the stored code."""
        return {"mission": self.mission, "fishstation": self.fishstation, "catchsample": self.raw_named,
                "individual": self.individual}

    @cached_property
    def filtered_levels(self) -> dict[str, DataFrame]:
        """The four levels after code corrections and filters, children following their parents."""
        tows = self.fishstation.where(ST.station_filter()).join(
            self.mission.select(*MISSION_KEY), MISSION_KEY, "left_semi")
        keys = self.kept.select(*TOW_KEY, "catchsampleid").distinct()
        fish = self.individual.join(keys, TOW_KEY + ["catchsampleid"], "left_semi")
        return {"mission": self.mission, "fishstation": tows, "catchsample": self.kept, "individual": fish}

    # -- tows ------------------------------------------------------------------------
    @cached_property
    def tows(self) -> DataFrame:
        """Valid tows with midpoint, projected position, stratum and depth layers."""
        t = ST.valid_tows(self.fishstation, self.mission)
        t = S.project(t, self.projection)
        t = self.strata.assign(t)
        return self._stage(ST.with_depth_layers(t), "tows")

    # -- catches ---------------------------------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        on_valid_tows = self.named.join(self.tows.select(*TOW_KEY).distinct(), TOW_KEY, "left_semi")
        return C.keep_catches(on_valid_tows, self.tables.species_group)

    @cached_property
    def imputed(self) -> DataFrame:
        return self._stage(C.impute_catch(self.kept), "imputed")

    @cached_property
    def split_keys(self) -> DataFrame:
        return C.split_catch_keys(self.imputed)

    @cached_property
    def merged_parts(self) -> DataFrame:
        """Merged catch rows, one per tow and species, before the tow join."""
        return self._stage(C.merge_catch_parts(self.imputed.select(*PART_COLUMNS)), "merged_parts")

    @cached_property
    def merged(self) -> DataFrame:
        tow_cols = self.tows.select(*TOW_KEY, *TOW_ATTRIBUTES, "layers")
        return self.merged_parts.join(tow_cols, TOW_KEY, "inner")

    @cached_property
    def depth_flagged(self) -> DataFrame:
        return C.depth_layer_flags(self.merged)

    @cached_property
    def depth_rejects(self) -> DataFrame:
        return self.depth_flagged.where(F.col("reject_reason").isNotNull())

    @cached_property
    def density(self) -> DataFrame:
        """Swept-area density and biomass per merged, depth-checked catch row.

        Rows whose density can't be computed are counted while the table is
        written, and a warning tells how many there are.
        """
        kept = self.depth_flagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
        rows = C.add_density(kept)
        if not self.staged:
            return rows
        seen = Observation("densities")
        rows = self._stage(rows.observe(seen, F.count_if(F.col("density").isNull()).alias("missing")), "density")
        missing = seen.get.get("missing", 0)
        if missing:
            log.warning("%d catch rows have no density; the report missing_density lists them", missing)
        return rows

    # -- groups and indices ------------------------------------------------------------
    @cached_property
    def assigned(self) -> DataFrame:
        return G.assign_groups(self.density, self.tables.species_group)

    @cached_property
    def tow_group_totals(self) -> DataFrame:
        return self._stage(G.tow_group_totals(self.density, self.assigned, self.groups), "tow_group_totals")

    @cached_property
    def wide_tows(self) -> DataFrame:
        """Tows with their own and their cruise's columns, and their values by species and by group."""
        columns = [n for n, _, key in FISHSTATION_FIELDS if not key]
        rows = self.tows.select(*TOW_KEY, "platformname", "cruise", *columns, "lat", "lon", "stratum")
        return self._stage(W.wide_tows(rows, self.density, self.assigned, self.groups), "wide_tows",
                           by_year=True)

    @cached_property
    def stratum_means(self) -> DataFrame:
        return G.stratum_group_means(self.tow_group_totals)

    @cached_property
    def raised(self) -> DataFrame:
        return I.stratum_raised_indices(self.density.select("survey_year"), self.coverage,
                                        self.stratum_means, self.groups)

    @cached_property
    def unresolved(self) -> DataFrame:
        return Q.unresolved_names(self.raw_named, self.named)

    @cached_property
    def reconciliation(self) -> DataFrame:
        return Q.merge_reconciliation(self.imputed, self.split_keys, self.merged_parts)

    @cached_property
    def failing_years(self) -> DataFrame:
        return Q.failing_years(self.unresolved, self.reconciliation)

    @cached_property
    def indices(self) -> DataFrame:
        return I.survey_indices(self.raised, self.failing_years)

    @cached_property
    def precision(self) -> DataFrame:
        return I.index_precision(self.indices, self.tow_group_totals, self.coverage)

    @cached_property
    def tow_influence(self) -> DataFrame:
        return I.tow_influence(self.indices, self.tow_group_totals, self.coverage)

    @cached_property
    def distribution_shift(self) -> DataFrame:
        return D.distribution_shift(self.indices, self.tow_group_totals, self.tows, self.coverage)

    @cached_property
    def indices_with_empty_tows(self) -> DataFrame:
        """Indices in which every valid tow counts in its stratum mean."""
        all_tows = self.tows.select(*TOW_KEY, "stratum")
        totals = G.tow_group_totals(all_tows, self.assigned, self.groups)
        means = G.stratum_group_means(totals)
        raised = I.stratum_raised_indices(self.density.select("survey_year"), self.coverage,
                                          means, self.groups)
        return I.survey_indices(raised, self.failing_years)

    # -- lengths -----------------------------------------------------------------------
    @cached_property
    def catch_parts(self) -> DataFrame:
        """Every kept catch part with its merged catch and tow attributes."""
        id_map = L.surviving_catch_ids(self.imputed, self.merged_parts)
        cols = ["aphia", "scientificname", "stratum", "catchcount", "lengthsamplecount",
                "platformname", "station", "stationstartdate", "stationstarttime",
                "stationstopdate", "stationstoptime", "lat", "lon", "distance", "layers"]
        return L.catches_of_parts(id_map, self.density, cols)

    @cached_property
    def fish(self) -> DataFrame:
        """Measured fish attached to their merged catch, with tow attributes."""
        return L.reparent_individuals(self.individual, self.catch_parts)

    @cached_property
    def fish_classes(self) -> DataFrame:
        return L.with_length_classes(self.fish)

    @cached_property
    def catch_lengths(self) -> DataFrame:
        """Every catch part with its fish counted by length class; all length reports derive from it."""
        return self._stage(L.catch_lengths(self.individual, self.catch_parts), "catch_lengths")

    @cached_property
    def length_counts(self) -> DataFrame:
        return L.class_rows(self.catch_lengths)

    @cached_property
    def tow_lengths(self) -> DataFrame:
        """Every tow and species with its length classes and their raised numbers."""
        return self._stage(L.tow_lengths(self.catch_lengths), "tow_lengths")

    @cached_property
    def length_summary(self) -> DataFrame:
        return L.length_class_summary(self.tow_lengths)

    @cached_property
    def corrected_density(self) -> DataFrame:
        return L.corrected_tow_density(self.tow_lengths)

    @cached_property
    def length_frequency(self) -> DataFrame:
        return L.length_frequency(self.length_summary)

    @cached_property
    def length_class_order(self) -> DataFrame:
        return L.length_class_order(self.length_summary)

    @cached_property
    def abundance_at_length(self) -> DataFrame:
        return L.abundance_at_length(self.length_summary, self.stratum_means, self.coverage)

    @cached_property
    def fish_condition(self) -> DataFrame:
        return L.fish_condition(self.individual, self.catch_parts)

    # -- positions ---------------------------------------------------------------------
    def projected(self, df: DataFrame) -> DataFrame:
        """Add projected ``x``/``y`` of ``lat``/``lon`` to any frame."""
        return S.project(df, self.projection)

    @cached_property
    def density_map(self) -> DataFrame:
        """Corrected density per tow and species with position and decade class."""
        d = self.projected(self.corrected_density.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
        return d.select("survey_year", "serialnumber", "station", "platformname", "aphia",
                        "scientificname", "lat", "lon", "x", "y", "density_keff",
                        decade_class("density_keff").alias("decade_class"))

    @cached_property
    def length_map(self) -> DataFrame:
        """Measured and corrected numbers by tow position and length class."""
        d = self.projected(self.length_summary.where(
            F.col("aphia").isin(*KEFF_SPECIES) & F.col("lgr").isNotNull()
            & F.col("lat").isNotNull() & F.col("lon").isNotNull()))
        return d.select("survey_year", "serialnumber", "station", "platformname", "aphia",
                        "scientificname", "lat", "lon", "x", "y", "lgr", "n",
                        F.col("lengthdistribution_keff").alias("corrected"))
