"""Atomic writes to Parquet tables using versioned manifests.

``mode("overwrite")`` deletes the old files before the new ones exist, and dynamic partition
overwrite neither clears a partition for empty input nor spans tables. This module therefore never
overwrites data. Rows are *staged* in a new folder, validated there, and *published* by committing a
small manifest of the active folders. Files from an interrupted run are unreferenced and never read.

Assumes a single writer per root. A conflicting commit is rejected on file systems whose rename does
not replace its target, such as HDFS.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnmart.operators.columns import conform_to_schema
from churnmart.schema import Table
from churnmart.session import new_workspace
from churnmart.sources.files import Folder

WHOLE_TABLE = "all"
MAX_FOLDERS_PER_PART = 64


@dataclass(frozen=True)
class Manifest:
    """A committed table version: the data folders of each partition, plus job metadata."""

    version: int = 0
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class ManifestLog:
    """A log of versioned manifests under a root. The highest version is the current one.

    ``followers`` are callbacks invoked with each manifest published through this instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root)
        self.followers: list[Callable[[Manifest], None]] = []
        self._folder = Folder(spark, f"{root}/_manifests")
        names = self._folder.names()
        self._latest = max(
            (int(n.removesuffix(".json")) for n in names if ".json" in n), default=0
        )

    def current(self) -> Manifest:
        version = self._latest
        while self._folder.exists(_manifest_name(version + 1)):
            version += 1
        self._latest = version
        if version == 0:
            return Manifest()
        return Manifest(**self._folder.read_json(_manifest_name(version)))

    def publish(
        self,
        base: Manifest,
        parts: Mapping[str, Sequence[str]],
        notes: Mapping | None = None,
    ) -> None:
        """Merge ``parts`` and ``notes`` into ``base`` and commit it, dropping empty partitions.

        Raises:
            FileExistsError: another writer has committed since ``base`` was read.
        """
        merged = {
            name: folders
            for name, folders in {**base.parts, **parts}.items()
            if folders
        }
        manifest = Manifest(base.version + 1, merged, {**base.notes, **(notes or {})})
        self._folder.write_json(_manifest_name(manifest.version), asdict(manifest))
        self.announce()

    def announce(self) -> None:
        """Invoke each registered callback with the current manifest."""
        for callback in self.followers:
            callback(self.current())


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write, with its row count and the output folder of each partition."""

    files: TableFiles
    rows: int
    folders: Mapping[str, str]

    @cached_property
    def frame(self) -> DataFrame:
        return self.files.read(self.folders.values())


class TableFiles:
    """The immutable Parquet folders of one table, optionally partitioned by a date column."""

    def __init__(
        self, spark: SparkSession, path: str, table: Table, by_date: str | None = None
    ):
        self.spark = spark
        self.table = table
        self.by_date = by_date
        self.folder = Folder(spark, path)

    def stage(self, df: DataFrame) -> StagedWrite:
        """Conform ``df`` to the table schema by column name and write it to a new folder."""
        name = f"write_id={uuid.uuid4().hex}"
        metrics = Observation()
        writer = (
            conform_to_schema(df, self.table)
            .observe(metrics, F.count("*").alias("rows"))
            .write
        )
        writer.parquet(f"{self.folder.path}/{name}", partitionBy=self.by_date)
        return StagedWrite(self, metrics.get["rows"], self._parts_of(name))

    def read(self, folders: Iterable[str], with_folder: bool = False) -> DataFrame:
        """Read folders as one table. ``with_folder`` adds each row's write folder as ``folder``."""
        paths = [f"{self.folder.path}/{name}" for name in folders]
        reader = self.spark.read.option("basePath", self.folder.path)
        reader = reader.schema(f"{self.table.ddl}, write_id string")
        df = reader.parquet(*paths) if paths else self._none()
        folder_exprs = ["'write_id=' || write_id AS folder"] if with_folder else []
        return df.selectExpr(*self.table.columns, *folder_exprs)

    def leftovers(self, active_folders: Iterable[str]) -> list[str]:
        """Return the paths of unreferenced folders: superseded, orphaned or still being written."""
        return _unreferenced_folders(self.folder, set(active_folders))

    def _parts_of(self, write_dir: str) -> dict[str, str]:
        if not self.by_date:
            return {WHOLE_TABLE: write_dir}
        prefix = f"{self.by_date}="
        partition_dirs = [
            name for name in self.folder.names(write_dir) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{write_dir}/{name}" for name in partition_dirs
        }

    def _none(self) -> DataFrame:
        types = {**self.table.types, "write_id": "string"}
        nulls = [
            f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in types.items()
        ]
        return self.spark.range(1).selectExpr(*nulls).limit(0)


class PublishedTable:
    """A table with atomic commits. Date partitions, if any, can be updated independently.

    A partition (*part*) is keyed by its ISO date string, or by ``WHOLE_TABLE`` if unpartitioned.
    """

    def __init__(
        self, spark: SparkSession, root: str, table: Table, by_date: str | None = None
    ):
        self.spark = spark
        self.root = str(root)
        self.files = TableFiles(spark, f"{root}/data", table, by_date)
        self.log = ManifestLog(spark, root)

    @property
    def notes(self) -> Mapping[str, Any]:
        return self.log.current().notes

    def dates(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions without scanning any data."""
        return sorted(map(date.fromisoformat, self.log.current().parts))

    def read(self, parts: Iterable[date | str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not affect it."""
        active = self.log.current().parts
        selected = active if parts is None else dict.fromkeys(map(str, parts))
        return self.files.read(
            folder for part in selected for folder in active.get(part, ())
        )

    def leftovers(self) -> list[str]:
        """Return the data folders not in the current manifest. See :meth:`TableFiles.leftovers`."""
        return self.files.leftovers(
            chain.from_iterable(self.log.current().parts.values())
        )

    def stage(self, df: DataFrame) -> StagedWrite:
        return self.files.stage(df)

    def replace(
        self,
        staged: StagedWrite,
        clear: Iterable[date | str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Replace the partitions in ``staged`` and drop any other partitions in ``clear``."""
        cleared = {str(part): [] for part in clear}
        replacements = {part: [folder] for part, folder in staged.folders.items()}
        self.log.publish(self.log.current(), cleared | replacements, notes)

    def append(self, staged: StagedWrite, notes: Mapping | None = None) -> None:
        """Commit a staged write as an append."""
        base = self.log.current()
        updated = {
            part: [*base.parts.get(part, ()), new]
            for part, new in staged.folders.items()
        }
        self.log.publish(base, updated, notes)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PART) -> None:
        """Merge the smaller folders into one in each partition that exceeds ``max_folders``."""
        for part, folders in self.log.current().parts.items():
            if len(folders) > max_folders:
                by_size = sorted(folders, key=self.files.folder.size, reverse=True)
                large = by_size[: max_folders // 2]
                small = by_size[max_folders // 2 :]
                merged = self.stage(self.files.read(small).hint("rebalance"))
                self.log.publish(
                    self.log.current(), {part: [*large, *merged.folders.values()]}
                )

    def write(self, df: DataFrame, clear: Iterable[date | str] = ()) -> DataFrame:
        """Stage and replace in one step, then read back and return the written rows."""
        staged = self.stage(df)
        self.replace(staged, clear)
        return self.read(staged.folders)


def new_table(
    spark: SparkSession,
    table: Table,
    by_date: str | None = None,
    root: str | None = None,
) -> PublishedTable:
    """Open the table at ``root``, or an empty table in a new workspace if no root is given."""
    return PublishedTable(
        spark, root or new_workspace(spark, table.name), table, by_date
    )


def find_unreferenced_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the unreferenced data folders of published tables at or directly under ``root``."""
    folder, paths = Folder(spark, root), []
    for table_dir in (
        folder,
        *(Folder(spark, f"{folder.path}/{name}") for name in folder.names()),
    ):
        if table_dir.exists("data") and table_dir.exists("_manifests"):
            parts = ManifestLog(spark, table_dir.path).current().parts
            data_dir = Folder(spark, f"{table_dir.path}/data")
            paths += _unreferenced_folders(
                data_dir, set(chain.from_iterable(parts.values()))
            )
    return paths


def _unreferenced_folders(data_dir: Folder, active: set[str]) -> list[str]:
    referenced_writes = {name.partition("/")[0] for name in active}
    names = {
        write_dir
        for write_dir in data_dir.names()
        if write_dir not in referenced_writes
    }
    for write_dir in referenced_writes - active:
        names |= {
            f"{write_dir}/{part}" for part in data_dir.names(write_dir) if "=" in part
        } - active
    return [f"{data_dir.path}/{name}" for name in sorted(names)]
