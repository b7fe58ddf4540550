"""Read the input tables in a folder using their declared schemas."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelflife.policy import STANDARD_CADENCE_RULES
from shelflife.sources.files import SharedPath
from shelflife.sources.formats import FILE_FORMATS
from shelflife.sources.output import Edition, OutputFolder
from shelflife.sources.readers import TextLayout, check_columns, read_table
from shelflife.sources.schemas import SCHEMAS

# The table that lists an archive's expired snapshots.
EXPIRED_PULLS = "expired_pulls"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike `createDataFrame`, it needs no Python worker and has a known size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows], default=str)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def standard_cadence_rules(spark: SparkSession) -> DataFrame:
    """Return the built-in age limits as a cadence_rules table."""
    rules = ((label, *limits) for label, limits in STANDARD_CADENCE_RULES.items())
    return literal_table(spark, rules, SCHEMAS["cadence_rules"])


class Catalog:
    """A folder of input tables.

    A table is a file or folder named `<table>.parquet`, `.orc`, `.json` or `.csv`. The folder may also be the
    output of another job, such as the archive or the merged inventory; that job's tables take precedence.

    Args:
        max_files_per_batch: The maximum number of files per micro-batch when a stream processes a backlog.
        layout: The record layout of the JSON and CSV files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_files_per_batch: int | None = None,
        layout: TextLayout = TextLayout(),
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.max_files_per_batch = max_files_per_batch
        self.layout = layout
        self._checked_files: dict[str, set[str]] = {}

    @cached_property
    def _edition(self) -> Edition:
        return OutputFolder(self.spark, self.folder).current()

    def _file_format(self, name: str) -> str | None:
        available_formats = (
            f
            for f in FILE_FORMATS
            if SharedPath(self.spark, f"{self.folder}/{name}.{f}").exists()
        )
        return next(available_formats, None)

    def __contains__(self, name: str) -> bool:
        return self._file_format(name) is not None or name in self._edition

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in `SCHEMAS`."""
        if name in self._edition:
            return self._edition.read(name).select(*SCHEMAS[name].names)
        file_format = self._file_format(name)
        if file_format is None:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return read_table(
            self.spark,
            f"{self.folder}/{name}.{file_format}",
            SCHEMAS[name],
            file_format,
            self.layout,
        )

    def stream(self, name: str) -> DataFrame:
        """Read `<name>.parquet` as a stream, including both existing files and files added later."""
        self._checked_files.setdefault(name, set())
        self.check_streams()
        path = f"{self.folder}/{name}.parquet"
        if SharedPath(self.spark, path).is_file():
            # The streaming file source accepts a folder or a glob pattern, but not a plain file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        # By default Spark ignores files over a week older than the newest, which could skip late-arriving data.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(path)

    def check_streams(self) -> None:
        """Raise `MissingColumns` if a new file in any of this catalog's streams is missing a column."""
        for name, checked_files in list(self._checked_files.items()):
            path = f"{self.folder}/{name}.parquet"
            files = set(
                self.spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
            )
            check_columns(
                self.spark, path, sorted(files - checked_files), SCHEMAS[name]
            )
            self._checked_files[name] = files

    def unexpired(self, manifests: DataFrame) -> DataFrame:
        """Filter out the manifests of snapshots that have expired from this archive."""
        if EXPIRED_PULLS not in self._edition:
            return manifests
        return manifests.join(
            self._edition.read(EXPIRED_PULLS), "snapshot_id", "left_anti"
        )

    def refreshed(self) -> Catalog:
        """Return a new catalog for the folder's current contents. Each instance caches its file listings."""
        return Catalog(self.spark, self.folder, self.max_files_per_batch, self.layout)

    @cached_property
    def inventory(self) -> DataFrame:
        """One row per published asset; `uid` is unique and never null."""
        return self.table("asset_inventory")

    @cached_property
    def tracker(self) -> DataFrame:
        """One row per planned release; there is no primary key."""
        return self.table("release_tracker")

    @cached_property
    def rules(self) -> DataFrame:
        """Age limits per update frequency, from the cadence_rules table if present or the built-in defaults."""
        return (
            self.table("cadence_rules")
            if "cadence_rules" in self
            else standard_cadence_rules(self.spark)
        )

    @cached_property
    def manifests(self) -> DataFrame:
        """Manifests of archived pulls; rows with the same `snapshot_id` are duplicates."""
        return self.unexpired(self.table("pull_manifests"))

    @cached_property
    def inventory_snapshots(self) -> DataFrame:
        """The inventory of every archived pull; rows with the same `snapshot_id` and `uid` are duplicates."""
        return self.table("inventory_snapshots")

    @cached_property
    def tracker_snapshots(self) -> DataFrame:
        """The tracker of every archived pull; identical rows count as separate entries."""
        return self.table("tracker_snapshots")

    @cached_property
    def uploads(self) -> DataFrame:
        """The data upload log; rows with the same `update_id` are duplicates."""
        return self.table("asset_updates")
