"""The extract tables of one data folder, read lazily as Parquet."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "holding_rows", "upload_lines", "extract_files", "field_layouts", "branches", "offer_outcomes",
)

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# The JVM interprets longer methods instead of compiling them.
COMPILED_METHOD_BYTES = 8000

_HASHED_GROUPS = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
# Roll-up states of clients that a task holds before it sorts; each takes one to two KB.
CLIENTS_IN_MEMORY = 100_000

_READ_BYTES = "spark.sql.files.maxPartitionBytes"
# Lines are small in Parquet, some 40 bytes each, so this is already several 100,000 of them.
TASK_BYTES = 16 << 20


@dataclass
class PortfolioTables:
    """Handles on the bank tables of one folder; nothing is read until an action runs."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))
        return self._cache[name]

    @property
    def holding_rows(self) -> DataFrame:
        return self.table("holding_rows")

    @property
    def upload_lines(self) -> DataFrame:
        return self.table("upload_lines")

    @property
    def extract_files(self) -> DataFrame:
        return self.table("extract_files")

    @property
    def field_layouts(self) -> DataFrame:
        return self.table("field_layouts")

    @property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @property
    def offer_outcomes(self) -> DataFrame:
        return self.table("offer_outcomes")

    def replaced(self, **frames: DataFrame) -> PortfolioTables:
        """The same tables with some of them replaced, e.g. by fewer rows."""
        return PortfolioTables(self.spark, self.folder, dict(frames))

    def memo(self, key, build):
        """Build a lazy plan once per key.  Only the plan is kept, not data: every action
        still reads the tables."""
        k = ("plan",) + tuple(key)
        if k not in self._cache:
            self._cache[k] = build()
        return self._cache[k]


def load_tables(spark: SparkSession, folder: str) -> PortfolioTables:
    """Tables of `folder` as its files are now; files that land later need a new handle.

    Typing a line takes many expressions.  Fused into one generated method they exceed the size
    that the JVM compiles, so the session is told to keep such stages in smaller methods.
    It is also told to roll up many clients in memory, where Spark by default sorts whole lines
    from the 129th client on, and to give a task no more lines than suit that.
    """
    if int(spark.conf.get(_METHOD_LIMIT)) > COMPILED_METHOD_BYTES:
        spark.conf.set(_METHOD_LIMIT, COMPILED_METHOD_BYTES)
    if int(spark.conf.get(_HASHED_GROUPS)) < CLIENTS_IN_MEMORY:
        spark.conf.set(_HASHED_GROUPS, CLIENTS_IN_MEMORY)
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > TASK_BYTES:
        spark.conf.set(_READ_BYTES, TASK_BYTES)
    return PortfolioTables(spark, folder)
