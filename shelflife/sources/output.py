"""Output folders with atomic multi-table commits.

Spark's overwrite mode deletes and then writes, one table at a time, so a reader can see an empty table or
tables from two different runs. Here every write goes to a new hidden folder, and a small JSON manifest, created
last, lists the folders that make up the current version, or *edition*. Each table produced by a single full write
is then moved to a stable path, where any reader finds exactly its current rows:

    <root>/<table>/part-*.parquet
    <root>/_editions/0000000002.json
    <root>/_store/<table>/write_id=0000000001-<unique>/part-*.parquet

A table made up of several writes, such as a streaming output, has no stable path and is read through `Edition`.
An interrupted job leaves only unreferenced folders. Nothing is overwritten, and a run deletes only what it wrote
itself (`OutputFolder.expire`); `Edition.superseded_folders` lists what else is safe to delete. The manifests in
`_editions` must be retained. Each root supports only one writing job at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from shelflife.session import run_concurrently
from shelflife.sources.files import NewPath, SharedPath
from shelflife.sources.formats import read_options, write_options

# Tiered compaction limits small files from streaming: every 16 writes are merged into one, every 16 of those
# into one, and so on. Patches are compacted into the base table once they reach 20% of its size.
WRITES_PER_FOLD = 16
MAX_PATCH_SHARE = 0.2

_WRITE, _REMOVED = "write_id", "_removed"

# Marker file that identifies the write at a table's stable path.
_WRITE_ID = "_write_id"


@dataclass
class _TableLocation:
    """A table's metadata, including its data folders relative to `<root>/_store/<table>`."""

    schema: dict
    file_format: str = "parquet"
    parts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    n_additions: int = 0

    @property
    def is_whole(self) -> bool:
        return (
            len(self.parts) == 1 and not self.n_additions and "/" not in self.parts[0]
        )


@dataclass
class Edition:
    """A consistent version of an output folder. `notes` holds the commit metadata recorded by the writer."""

    spark: SparkSession
    root: str
    number: int = 0
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, _TableLocation] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        table = self.tables[name]
        return self._locate(name, table.parts + table.patches)

    def superseded_folders(self) -> list[str]:
        """Return folders left by earlier editions or interrupted jobs that this edition does not reference."""
        superseded = []
        for name, table in self.tables.items():
            referenced = {*table.parts, *table.patches}
            partly_referenced = {
                part.partition("/")[0] for part in referenced
            } - referenced
            stored_parts = SharedPath(self.spark, self._path(name)).names()
            candidates = {
                part
                for part in stored_parts
                if f"{_WRITE}=" < part < f"{_WRITE}={self.number + 1:010d}"
            }
            for part in partly_referenced:
                children = SharedPath(self.spark, self._path(name, part)).names()
                candidates |= {f"{part}/{child}" for child in children if "=" in child}
            superseded += [
                self._path(name, part)
                for part in candidates - referenced - partly_referenced
            ]
        return sorted(superseded)

    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema, applying any upsert patches."""
        table = self.tables[name]
        base_df = self._load(name, table.parts)
        if not table.patches:
            return base_df
        unchanged_df = base_df.join(
            self._load(name, table.patches), table.key, "left_anti"
        )
        upserted_df = (
            self._newest_patches(name, table.patches)
            .filter(~F.col(_REMOVED))
            .drop(_REMOVED)
        )
        return upserted_df.unionByName(unchanged_df)

    def read_partitions(
        self, name: str, column: str, values: Iterable[int]
    ) -> DataFrame:
        """Read the given partitions written by `Draft.replace_partitions`, without listing any other folder."""
        partition_dirs = {f"{column}={value}" for value in values}
        return self._load(
            name,
            [
                part
                for part in self.tables[name].parts
                if part.rpartition("/")[2] in partition_dirs
            ],
        )

    def _newest_patches(self, name: str, patches: Sequence[str]) -> DataFrame:
        df = self._load(
            name, patches, **{_REMOVED: BooleanType(), _WRITE: StringType()}
        )
        if len(patches) > 1:
            latest_write_window = Window.partitionBy(*self.tables[name].key).orderBy(
                F.desc(_WRITE)
            )
            df = df.withColumn(_WRITE, F.rank().over(latest_write_window)).filter(
                F.col(_WRITE) == 1
            )
        return df.drop(_WRITE)

    def _path(self, name: str, part: str = "") -> str:
        return f"{self.root}/_store/{name}/{part}"

    def _served_part(self, name: str) -> str | None:
        """Return the ID of the write currently at a table's stable path, if any."""
        marker = SharedPath(self.spark, f"{self.root}/{name}/{_WRITE_ID}")
        return marker.read_text() if marker.exists() else None

    def _locate(self, name: str, parts: Iterable[str]) -> list[str]:
        served_part = self._served_part(name)
        return [
            f"{self.root}/{name}" if part == served_part else self._path(name, part)
            for part in parts
        ]

    def _serve(self) -> None:
        """Move each single-write table to its stable path, and the previous version back to `_store`."""
        for name, table in self.tables.items():
            served_part = self._served_part(name)
            target_part = table.parts[0] if table.is_whole else None
            if served_part == target_part:
                continue
            stable_path = SharedPath(self.spark, f"{self.root}/{name}")
            if served_part:
                stable_path.move_to(
                    SharedPath(self.spark, self._path(name, served_part))
                )
            if target_part:
                SharedPath(self.spark, self._path(name, target_part)).move_to(
                    stable_path
                )

    def _load(
        self, name: str, parts: Sequence[str], **extra_columns: DataType
    ) -> DataFrame:
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        for column, data_type in extra_columns.items():
            schema.add(column, data_type)
        options = read_options(table.file_format, line_separator="\n")
        if _WRITE in extra_columns or any("/" in part for part in parts):
            options["basePath"] = self._path(name)
        paths = self._locate(name, parts)
        return self.spark.read.load(paths, table.file_format, schema, **options).select(
            *schema.names
        )


@dataclass
class Draft(Edition):
    """An uncommitted edition. It reads its own writes, which are not yet visible to other readers."""

    _own_paths: dict[str, NewPath] = field(
        default_factory=dict, compare=False, repr=False
    )
    _write_numbers: Iterator[int] = field(
        default_factory=count, compare=False, repr=False
    )

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, _TableLocation(schema.jsonValue()))

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Replace the table's contents with `df`.

        Raises:
            FileExistsError: The table's stable path exists but was not written by one of these jobs.
        """
        if (
            not self._served_part(name)
            and SharedPath(self.spark, f"{self.root}/{name}").exists()
        ):
            raise FileExistsError(
                f"{self.root}/{name} is in the way of the table of that name"
            )
        self.tables[name] = _TableLocation(df.schema.jsonValue(), file_format)
        part = self._write(name, df)
        SharedPath(self.spark, self._path(name, f"{part}/{_WRITE_ID}")).create(part)
        self.tables[name].parts.append(part)

    def compact(self, name: str) -> None:
        """Rewrite a table as a single write, which also gives it a stable path."""
        self.replace(name, self.read(name), self.tables[name].file_format)

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark,
            (partial(self.replace, *table, file_format) for table in tables.items()),
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""
        self.declare(name, df.schema)
        self._add(name, self.tables[name].parts, df, fold=self._load)

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence[int]
    ) -> None:
        """Replace the partitions for the given values of an integer column, leaving the others unchanged."""
        self.declare(name, df.schema)
        if not values:
            return
        table = self.tables[name]
        filtered_df = df.filter(
            f"`{column}` IN ({', '.join(f'{value:d}' for value in values)})"
        )
        write_dir = self._write(name, filtered_df, partition_by=column)
        self.drop_partitions(name, column, values)
        children = SharedPath(self.spark, self._path(name, write_dir)).names()
        table.parts += sorted(
            f"{write_dir}/{child}"
            for child in children
            if child.startswith(f"{column}=")
        )

    def drop_partitions(self, name: str, column: str, values: Iterable[int]) -> None:
        """Drop the given partitions from the table's metadata. Their files are superseded, not deleted."""
        partition_dirs = {f"{column}={value}" for value in values}
        table = self.tables[name]
        table.parts = [
            part
            for part in table.parts
            if part.rpartition("/")[2] not in partition_dirs
        ]

    def upsert(
        self, name: str, key: list[str], df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the existing rows whose key is in `df` or `removed`, then insert `df`.

        Uses merge-on-read: only the changes are written, as a patch that `read` applies to the table, so the cost
        scales with the size of the change. Key columns must not be null; several rows may share a key.
        """
        if name not in self or not self.folders(name):
            self.replace(name, df)
            return
        patch_df = df.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            tombstones_df = removed.select(*key, F.lit(True).alias(_REMOVED))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        table = self.tables[name]
        table.key = key
        self._add(name, table.patches, patch_df, fold=self._newest_patches)
        patches_merged = table.n_additions % WRITES_PER_FOLD == 0
        if patches_merged and self._size(
            name, table.patches
        ) >= MAX_PATCH_SHARE * self._size(name, table.parts):
            self.compact(name)

    def _add(
        self,
        name: str,
        parts: list[str],
        df: DataFrame,
        fold: Callable[[str, list[str]], DataFrame],
    ) -> None:
        parts.append(self._write(name, df))
        self.tables[name].n_additions += 1
        n_writes = self.tables[name].n_additions
        while n_writes % WRITES_PER_FOLD == 0:
            parts[-WRITES_PER_FOLD:] = [
                self._write(name, fold(name, parts[-WRITES_PER_FOLD:]))
            ]
            n_writes //= WRITES_PER_FOLD

    def _size(self, name: str, parts: Iterable[str]) -> int:
        return sum(
            SharedPath(self.spark, folder).size()
            for folder in self._locate(name, parts)
        )

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write `df` to a new folder and return its name, which sorts after those of all earlier writes."""
        table = self.tables[name]
        folder = NewPath(
            self.spark,
            self._path(name),
            f"{_WRITE}={self.number:010d}-{next(self._write_numbers):04d}-",
        )
        self._own_paths[folder.location] = folder
        options = write_options(table.file_format)
        df.write.save(
            folder.location, table.file_format, partitionBy=partition_by, **options
        )
        return folder.name


class OutputFolder:
    """A folder of named tables that are committed together as numbered editions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._own_paths: dict[str, NewPath] = {}

    def child(self, name: str) -> OutputFolder:
        """Return an independent output folder nested under this one."""
        return OutputFolder(self.spark, f"{self.root}/{name}")

    def current(self) -> Edition:
        """Return the latest committed edition. Use the same edition for consistent reads across tables."""
        # Manifests are numbered consecutively, so exponential search avoids listing potentially millions of files.
        upper = next(
            number
            for number in (2**power for power in count())
            if not self._record(number).exists()
        )
        return self.edition(
            bisect_left(
                range(1, upper),
                True,
                key=lambda number: not self._record(number).exists(),
            )
        )

    def edition(self, number: int) -> Edition:
        """Load an edition by its 1-based number. Lower numbers return an empty edition."""
        if number < 1:
            return Edition(self.spark, self.root)
        manifest = json.loads(self._record(number).read_text())
        for table in manifest["tables"].values():
            # Older manifests include a sort order, which is not needed for reads.
            table.pop("sorted_by", None)
        tables = {
            name: _TableLocation(**table) for name, table in manifest["tables"].items()
        }
        return Edition(self.spark, self.root, number, manifest["notes"], tables)

    def read(self, name: str) -> DataFrame:
        """Read a table from the current edition."""
        return self.current().read(name)

    @contextmanager
    def next_edition(self, **notes: Any) -> Iterator[Draft]:
        """Yield a draft based on the current tables and notes, and commit it if the block succeeds."""
        current = self.current()
        draft = Draft(
            self.spark,
            self.root,
            current.number + 1,
            current.notes | notes,
            current.tables,
            self._own_paths,
        )
        yield draft
        tables = {name: asdict(table) for name, table in sorted(draft.tables.items())}
        self._record(draft.number).create(
            json.dumps({"notes": draft.notes, "tables": tables})
        )
        draft._serve()

    def serve(self) -> None:
        """Sync the stable paths with the current edition, in case a job was interrupted while moving tables."""
        self.current()._serve()

    def new_folder(self, parent: str) -> str:
        """Return an unused path under `parent` for non-table files. This run can delete it with `remove_own`."""
        folder = NewPath(self.spark, f"{self.root}/{parent}", f"{_WRITE}=w")
        self._own_paths[folder.location] = folder
        return folder.location

    def remove_own(self, folders: Iterable[str]) -> list[str]:
        """Delete the given folders that were written through this instance, and return the rest."""
        skipped = []
        for folder in folders:
            parent, _, child = folder.rpartition("/")
            if folder in self._own_paths:
                self._own_paths.pop(folder).remove()
            elif parent in self._own_paths:
                self._own_paths[parent].remove(child)
            else:
                skipped.append(folder)
        return skipped

    def expire(self, keep_editions: int) -> list[str]:
        """Delete this run's data for editions older than the latest `keep_editions`.

        Returns the expired folders written by other runs, which are not deleted.
        """
        if keep_editions < 1:
            raise ValueError("The current edition must be kept.")
        return self.remove_own(
            self.edition(self.current().number - keep_editions + 1).superseded_folders()
        )

    def _record(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_editions/{number:010d}.json")
