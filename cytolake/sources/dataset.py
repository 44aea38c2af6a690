"""Versioned datasets: folders of Parquet tables that are committed together atomically.

Each write goes to a new version folder and commits by replacing ``manifest.json``, which lists the folders
of each table. Readers therefore never see a partial write, a rerun replaces the result atomically, and
unchanged tables or input files are referenced rather than copied. Earlier versions are retained.

All matrices in a dataset use the same bucketing by cell, so joins with cell tables never shuffle them.
"""

from __future__ import annotations

import copy
import hashlib
import json
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytolake.sources.bucketing import (
    choose_bucket_count,
    materialize_bucketed,
    read_bucketed,
    write_bucketed,
)
from cytolake.sources.csv_exports import read_csv, write_csv
from cytolake.sources.files import StagingFolder, HadoopFileSystem, literal_path

MANIFEST = "manifest.json"
# Marker file recording the last started version, its base version and its writer ID.
# The version is uncommitted as long as its base version is still current.
BEGUN = "_begun"
MODALITIES = ("rna", "prot")
# Compact an upserted table once reading it would merge this many change sets.
MAX_CHANGE_SETS = 16

UnpackFn = Callable[[DataFrame], DataFrame]


def _file_key(source_file: str) -> str:
    """Hash a source file name, which may contain any character, into a path-safe partition value."""
    return hashlib.md5(source_file.encode("utf-8"), usedforsecurity=False).hexdigest()


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class WriterSupersededError(RuntimeError):
    """Raised when a newer writer has started on the same dataset. Only the newer writer may continue."""


class Dataset:
    """A stored dataset whose tables are accessed by name, such as ``cells``, ``rna/matrix`` and ``rna/features``."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        self.spark = spark
        self.path = HadoopFileSystem(spark).absolute(path)
        self.version: str = manifest["version"]
        self.notes: dict = manifest["notes"]
        self._tables: dict[str, dict] = manifest["tables"]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return HadoopFileSystem(spark).exists(f"{path}/{MANIFEST}")

    @staticmethod
    def open(spark: SparkSession, path: str) -> Dataset:
        if not Dataset.exists(spark, path):
            raise FileNotFoundError(f"No finished dataset at {path}")
        return Dataset(
            spark,
            path,
            json.loads(HadoopFileSystem(spark).read_text(f"{path}/{MANIFEST}")),
        )

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    @property
    def modalities(self) -> list[str]:
        """The stored modalities: RNA and protein first, then any others sorted by name."""
        stored = [
            name.partition("/")[0]
            for name in self.names
            if name.partition("/")[2] == "matrix"
        ]
        return [
            modality
            for modality in dict.fromkeys([*MODALITIES, *stored])
            if modality in stored
        ]

    @property
    def n_buckets(self) -> int:
        """The bucket count of the stored matrices, or one derived from the cell count if none are bucketed."""
        bucket_counts = [
            table["buckets"]
            for table in list(self._tables.values())
            if "buckets" in table
        ]
        return (
            bucket_counts[0]
            if bucket_counts
            else choose_bucket_count(self.spark, self.notes.get("n_cells", 0))
        )

    def bucketed(self, name: str) -> DataFrame:
        """Return a matrix bucketed for repeated joins, materializing a scratch copy if it is stored unbucketed."""
        df = self[name]
        return (
            df
            if "buckets" in self._tables[name]
            else materialize_bucketed(df, self.n_buckets)
        )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        df = self._scan(name, self.folders(name))
        key = self._tables[name].get("key")
        if not key or len(self.folders(name)) == 1:
            return df.drop("_change")
        columns = df.drop("_change").columns
        return (
            df.groupBy(*key)
            .agg(F.max_by(F.struct(*columns), "_change").alias("row"))
            .select("row.*")
        )

    def section(self, prefix: str) -> Dataset:
        """Return the tables under ``prefix/`` as a separate dataset."""
        matching_names = [
            name for name in self._tables if name.startswith(f"{prefix}/")
        ]
        tables = {
            name.removeprefix(f"{prefix}/"): self._tables[name]
            for name in matching_names
        }
        return Dataset(
            self.spark,
            self.path,
            {"version": self.version, "notes": {}, "tables": tables},
        )

    def of_files(self, name: str, source_files: Iterable[str]) -> DataFrame:
        """Read only the partitions for ``source_files`` from a table partitioned by source file."""
        return self._scan(name, self.folders(name, source_files))

    def of_shelf(self, name: str, partition: int) -> DataFrame:
        """Read a single ``shelf`` partition of a table written by ``put_shelved``."""
        return self._scan(
            name,
            [
                folder
                for folder in self.folders(name)
                if folder.endswith(f"/shelf={partition}")
            ],
        )

    def csv(self, name: str, column_types: dict[str, str]) -> DataFrame:
        """Read a CSV export. ``column_types`` maps each possible column to its data type."""
        (folder,) = self.folders(name)
        return read_csv(
            self.spark,
            folder,
            {column: column_types[column] for column in self._schema(name).names},
        )

    def folders(
        self, name: str, source_files: Iterable[str] | None = None
    ) -> list[str]:
        """Return a table's current data folders, optionally filtered by source file."""
        if name not in self:
            raise KeyError(f"The dataset at {self.path} has no table {name!r}")
        parts = self._tables[name]["parts"]
        if source_files is not None:
            file_keys = set(map(_file_key, source_files))
            parts = [
                part for part in parts if part.rpartition("/file=")[2] in file_keys
            ]
        return [self._resolve(part) for part in parts]

    def _resolve(self, part: str) -> str:
        if urlsplit(part).scheme:
            return part
        base = self.path
        while part.startswith("../"):
            base, part = posixpath.dirname(base), part[3:]
        return f"{base}/{part}"

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        if "buckets" in self._tables[name] and len(folders) == 1:
            return read_bucketed(
                self.spark,
                folders[0],
                self._schema(name),
                self._tables[name]["buckets"],
            )
        return self.spark.read.schema(self._schema(name)).parquet(
            *map(literal_path, folders)
        )


class DatasetWriter(Dataset):
    """A context manager that writes the next version of a dataset and commits it on a clean exit.

    With ``amend``, the new version starts from the current tables and notes; otherwise it starts empty.

    On error, the writer deletes the folder it created. A killed writer cannot clean up, so the next writer reuses its
    uncommitted version and overwrites its tables. If the earlier writer is still running, it is fenced off: its next
    table write fails and it cannot commit. Committed versions are never modified.

    Matrices derived from a bucketed matrix are written without a shuffle if ``n_buckets`` matches its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        amend: bool = False,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, path, {"version": "", "notes": {}, "tables": {}})
        self._given_buckets, self._claim = n_buckets, ""
        self._writes: Counter[str] = Counter()
        self._draft: StagingFolder | None = None
        self._published = (
            Dataset.open(spark, path) if Dataset.exists(spark, path) else None
        )
        if amend and self._published:
            self.share(self._published)

    def __enter__(self) -> DatasetWriter:
        fs = HadoopFileSystem(self.spark)
        marker_path = f"{self.path}/{BEGUN}"
        current_version = self._published.version if self._published else ""
        previous_claim = fs.read_text(marker_path) if fs.exists(marker_path) else ""
        started_version, _, base_version = previous_claim.partition(" by ")[
            0
        ].partition(" after ")
        if base_version == current_version and re.fullmatch(
            r"v\d{8}T\d{6}-[0-9a-f]{8}", started_version
        ):
            self.version = started_version
        else:
            self._draft = StagingFolder(
                self.spark, self.path, f"v{datetime.now(UTC):%Y%m%dT%H%M%S}-"
            )
            self.version = self._draft.name
        self._claim = f"{self.version} after {current_version} by {uuid.uuid4().hex}"
        fs.write_text(marker_path, self._claim)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._check_claim()
        if exc_type is None:
            manifest = {
                "version": self.version,
                "notes": self.notes,
                "tables": self._tables,
            }
            HadoopFileSystem(self.spark).write_text(
                f"{self.path}/{MANIFEST}", json.dumps(manifest, sort_keys=True)
            )
        elif self._draft:
            self._draft.abandon()
            HadoopFileSystem(self.spark).write_text(f"{self.path}/{BEGUN}", "")

    def _check_claim(self) -> None:
        if (
            HadoopFileSystem(self.spark).read_text(f"{self.path}/{BEGUN}")
            != self._claim
        ):
            raise WriterSupersededError(
                f"Another writer has taken over the dataset at {self.path}"
            )

    @property
    def _mode(self) -> str:
        return "error" if self._draft else "overwrite"

    def share(self, source: Dataset) -> None:
        """Shallow-clone another dataset's notes and tables without copying their data files."""
        self.notes.update(source.notes)
        scheme_and_authority = urlsplit(self.path)[:2]
        for name, table in source._tables.items():
            parts = [
                (
                    posixpath.relpath(folder, self.path)
                    if urlsplit(folder)[:2] == scheme_and_authority
                    else folder
                )
                for folder in source.folders(name)
            ]
            self._tables[name] = {**copy.deepcopy(table), "parts": parts}

    def _new_part(self, name: str) -> str:
        self._check_claim()
        self._writes[name] += 1
        return f"{self.version}/{name}" + (
            f".{self._writes[name]}" if self._writes[name] > 1 else ""
        )

    def discard(self, name: str) -> None:
        """Remove a table from this version's manifest."""
        self._tables.pop(name, None)

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a scan of the written data, so downstream steps do not recompute it."""
        self.discard(name)
        return self.append(name, rows)

    def put_matrix(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table like ``put``, but bucketed and sorted by ``cell_id``."""
        part = self._new_part(name)
        n_buckets = self._given_buckets or self.n_buckets
        write_bucketed(rows, self._resolve(part), n_buckets, self._mode)
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "parts": [part],
            "buckets": n_buckets,
        }
        return self[name]

    def put_shelved(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table, partitioned by the integer column ``shelf``, which is excluded from the stored schema."""
        part = self._new_part(name)
        rows.write.parquet(self._resolve(part), self._mode, partitionBy="shelf")
        parts = [
            f"{part}/{child}"
            for child in HadoopFileSystem(self.spark).children(self._resolve(part))
        ]
        self._tables[name] = {
            "schema": rows.drop("shelf").schema.jsonValue(),
            "parts": parts,
        }

    def put_csv(self, name: str, rows: DataFrame) -> None:
        """Overwrite a CSV export."""
        part = self._new_part(name)
        write_csv(rows, self._resolve(part), self._mode)
        self._tables[name] = {"schema": rows.schema.jsonValue(), "parts": [part]}

    def append(
        self,
        name: str,
        rows: DataFrame,
        *,
        by_file: bool = False,
        unpack: UnpackFn = _identity,
    ) -> DataFrame:
        """Append rows to a table and return a scan of them. With ``by_file``, partition them by ``source_file``.

        ``unpack`` expands packed rows to the table's schema after the shuffle.
        """
        table = self._tables.setdefault(
            name, {"schema": unpack(rows).schema.jsonValue(), "parts": []}
        )
        table.pop("buckets", None)
        part = self._new_part(name)
        if by_file:
            # Rebalancing co-locates each file's rows while splitting large files across several tasks.
            rebalanced_df = rows.withColumn("file", F.md5("source_file")).hint(
                "rebalance", "file"
            )
            unpack(rebalanced_df).write.parquet(
                self._resolve(part), self._mode, partitionBy="file"
            )
            parts = [
                f"{part}/{child}"
                for child in HadoopFileSystem(self.spark).children(self._resolve(part))
            ]
        else:
            unpack(rows).write.parquet(self._resolve(part), self._mode)
            parts = [part]
        table["parts"] += parts
        return self._scan(name, [self._resolve(part) for part in parts])

    def replace_files(
        self,
        name: str,
        rows: DataFrame,
        source_files: list[str],
        unpack: UnpackFn = _identity,
    ) -> None:
        """Overwrite the partitions for ``source_files`` with ``rows``, leaving the other partitions unchanged.

        A table that is not yet partitioned by source file is rewritten in that layout on the first call.
        """
        if name in self and not all(
            "/file=" in part for part in self._tables[name]["parts"]
        ):
            unchanged_df = self[name].filter(~F.col("source_file").isin(source_files))
            rows = unchanged_df.unionByName(unpack(rows), allowMissingColumns=True)
            unpack = _identity
            self.discard(name)
        stale_folders = set(self.folders(name, source_files)) if name in self else set()
        self.append(name, rows, by_file=True, unpack=unpack)
        table = self._tables[name]
        table["parts"] = [
            part for part in table["parts"] if self._resolve(part) not in stale_folders
        ]

    def upsert(self, name: str, rows: DataFrame, key: list[str]) -> None:
        """Upsert ``rows`` by ``key``, appending them as a change set that is merged on read."""
        change_seq = len(self.folders(name)) if name in self else 0
        self.append(name, rows.withColumn("_change", F.lit(change_seq)))
        self._tables[name]["key"] = key
        if change_seq >= MAX_CHANGE_SETS:
            merged_df = self[name]
            self.discard(name)
            self.upsert(name, merged_df, key)
