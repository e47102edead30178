"""Loading the survey, rule and geometry tables.

A survey store is a folder holding one Parquet dataset per table
(``mission.parquet``, ``fishstation.parquet`` ...).  Tables are read lazily:
nothing is scanned until a job runs, and Catalyst pushes each job's filters
and column lists into the Parquet scans.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SURVEY_LEVELS = ("mission", "fishstation", "catchsample", "individual")
RULE_TABLES = ("taxon", "code_fix", "species_group", "stratum_area", "stratum_vertex",
               "layer_metadata", "cruise_manifest", "catalog_response")
ALL_TABLES = SURVEY_LEVELS + RULE_TABLES


@dataclass
class SurveyTables:
    """The input tables of one survey store, read on demand.

    ``overrides`` replaces a table by a DataFrame, which is how a job feeds
    derived or streamed input through the same operators.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "SurveyTables":
        return cls(spark=spark, root=root)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"table {name!r} has no folder to be read from")
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> "SurveyTables":
        """A copy in which the named tables are replaced."""
        merged = dict(self.overrides)
        merged.update(tables)
        return SurveyTables(spark=self.spark, root=self.root, overrides=merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self.table(name)
        raise AttributeError(name)
