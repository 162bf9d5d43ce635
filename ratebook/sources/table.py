"""Versioned Parquet tables with atomic writes.

A plain Parquet directory is not safe for these jobs. A partial append would advance the last loaded
date past rows that were never written, and a partial overwrite would lose rows. Instead, Spark
writes each change to a new folder, and a small manifest lists the folders that make up the table::

    <root>/data/<write id>/part=<partition>/*.parquet
    <root>/versions/0000000007.json

Files are never overwritten or deleted. A failed write leaves an orphaned folder that no manifest
references. If two writers start from the same version, only one can commit the next, provided that
file renames are atomic. On object stores without that guarantee, run one writer per table.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.sources.filesystem import Folder
from ratebook.sources.literals import create_literal_df

_logger = logging.getLogger(__name__)

_DATA_PREFIX = "data/"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = 0

# The manifest lists every folder, so use low-cardinality partitions: index or period, not series.
_MAX_PARTITIONS = 100_000


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. Reopen the table and rerun the job."""


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by stream ID and batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class Manifest:
    """Metadata for a single table version.

    Attributes:
        schema: The table schema in Spark's JSON format.
        partition_by: A SQL expression that computes each row's integer partition value.
        source: Path to external Parquet data holding the initial rows. It must not be modified.
        replaced: The partitions whose rows in `source` have been superseded.
        folders: Data folder paths, relative to the root, or absolute if inherited by a clone.
        batches: The last committed batch number for each stream.
    """

    schema: dict
    partition_by: str | None = None
    source: str | None = None
    replaced: list[int] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """An immutable table snapshot. Writes return the next version and leave this one readable."""

    spark: SparkSession
    root: str
    version: int
    manifest: Manifest

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        *,
        partition_by: str | None = None,
        source: str | None = None,
    ) -> Table:
        """Create an empty table, or a copy-on-write clone of the Parquet data at `source`."""
        source_uri = Folder(spark, source).uri() if source else None
        manifest = Manifest(schema.jsonValue(), partition_by, source_uri)
        return cls(spark, root, 0, manifest)._publish()

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a table exists at `root`."""
        return Folder(spark, root).has(f"versions/{_manifest_name(0)}")

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Table:
        """Open the table at `root` as of `version`, which defaults to the latest."""
        log_dir = Folder(spark, f"{root}/versions")
        latest_version = _find_latest_version(log_dir)
        if latest_version < 0:
            raise FileNotFoundError(f"no table has been created at {root}")
        version = latest_version if version is None else version
        if not 0 <= version <= latest_version:
            raise ValueError(
                f"{root} has the versions 0 to {latest_version}, not {version}"
            )
        manifest = Manifest(**json.loads(log_dir.read_text(_manifest_name(version))))
        return cls(spark, root, version, manifest)

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        *,
        partition_by: str | None = None,
    ) -> Table:
        """Open the table at `root`, creating an empty one if it does not exist."""
        if cls.exists(spark, root):
            return cls.open(spark, root)
        return cls.create(spark, root, schema, partition_by=partition_by)

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson(self.manifest.schema)

    def latest(self) -> Table:
        """Return the latest version of this table."""
        return self.open(self.spark, self.root)

    def clone(self, root: str) -> Table:
        """Create a shallow clone at `root` that shares data files but is updated independently."""
        root_uri = Folder(self.spark, self.root).uri()
        shared_folders = [
            _resolve_path(root_uri, folder) for folder in self.manifest.folders
        ]
        return Table(
            self.spark, root, 0, replace(self.manifest, folders=shared_folders)
        )._publish()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only `partitions`. Pruned partition folders are never listed."""
        selected = None if partitions is None else set(partitions)
        folders = [
            f
            for f in self.manifest.folders
            if selected is None or _parse_partition_value(f) in selected
        ]
        if self.manifest.source is None:
            return self._read_folders(folders)
        source_df = read_parquet(self.spark, self.manifest.source, self.schema)
        if self.manifest.replaced:
            source_df = source_df.filter(
                ~self._partition().isin(self.manifest.replaced)
            )
        if selected is not None:
            source_df = source_df.filter(self._partition().isin(sorted(selected)))
        return (
            source_df.unionByName(self._read_folders(folders)) if folders else source_df
        )

    def written_since(self, baseline: Table) -> DataFrame:
        """Return the rows in this version that were written after the `baseline` version."""
        baseline_folders = set(baseline.manifest.folders)
        return self._read_folders(
            [f for f in self.manifest.folders if f not in baseline_folders]
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in `df`, one per folder a write would create."""
        partitions_df = (
            df.select(self._partition().alias("number")).distinct().orderBy("number")
        )
        partition_rows = partitions_df.take(_MAX_PARTITIONS + 1)
        if len(partition_rows) > _MAX_PARTITIONS:
            raise ValueError(f"the rows fall into over {_MAX_PARTITIONS} partitions")
        return [row.number for row in partition_rows]

    def last_written(self, partition: int) -> DataFrame | None:
        """Return the rows from the latest write to `partition`, or None if there was no write."""
        folders = [
            folder
            for folder in self.manifest.folders
            if _parse_partition_value(folder) == partition
        ]
        return self._read_folders(folders[-1:]) if folders else None

    def fragmented(self, min_folders: int) -> list[int]:
        """Return the partitions that appends have split into at least `min_folders` folders."""
        counts = Counter(map(_parse_partition_value, self.manifest.folders))
        return sorted(
            partition for partition, count in counts.items() if count >= min_folders
        )

    def unused_folders(self) -> list[str]:
        """Return the data folders this version does not reference: replaced or uncommitted data.

        They are safe to delete once no writer is active and no reader or clone needs an old version.
        """
        used, unused = set(self.manifest.folders), []
        for name in Folder(self.spark, f"{self.root}/{_DATA_PREFIX}").names():
            folders = set(self._folders_of_write(_DATA_PREFIX + name))
            unused += folders - used if folders & used else [_DATA_PREFIX + name]
        return sorted(_resolve_path(self.root, folder) for folder in unused)

    def has_committed(self, batch: MicroBatch) -> bool:
        """Return whether `batch` has already been committed as of this version."""
        return batch.number <= self.manifest.batches.get(batch.stream, -1)

    def append(
        self, df: DataFrame, *, rebalance: bool = False, batch: MicroBatch | None = None
    ) -> Table:
        """Append `df`, matching columns by name. Key uniqueness is not enforced.

        Set `rebalance` if `df` spans many partitions; otherwise every task writes a file to each.
        """
        return self._commit(self.manifest, self._write(df, rebalance), batch)

    def replace_partitions(
        self,
        partitions: Collection[int],
        df: DataFrame,
        *,
        rebalance: bool = True,
        batch: MicroBatch | None = None,
    ) -> Table:
        """Drop the data in `partitions` and append `df`, whose rows may belong to any partition.

        Disable `rebalance` if each task already holds rows for only a few partitions.
        """
        dropped = set(partitions)
        base_manifest = replace(
            self.manifest,
            folders=[
                f
                for f in self.manifest.folders
                if _parse_partition_value(f) not in dropped
            ],
            replaced=(
                sorted(dropped.union(self.manifest.replaced))
                if self.manifest.source
                else []
            ),
        )
        return self._commit(base_manifest, self._write(df, rebalance), batch)

    def overwrite(self, df: DataFrame, *, batch: MicroBatch | None = None) -> Table:
        """Replace the entire contents of the table with `df`."""
        base_manifest = replace(self.manifest, source=None, replaced=[], folders=[])
        return self._commit(base_manifest, self._write(df, rebalance=True), batch)

    def _partition(self) -> Column:
        return F.expr(self.manifest.partition_by or str(_DEFAULT_PARTITION))

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(_resolve_path(self.root, folder) for folder in folders))

    def _write(self, df: DataFrame, rebalance: bool) -> list[str]:
        """Stage `df` in new folders, invisible to readers until commit, and return their paths."""
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"rows have columns {dict(df.dtypes)}, the table has {expected_dtypes}"
            )
        df = df.select(*expected_dtypes, self._partition().alias(_PARTITION_COLUMN))
        if rebalance and self.manifest.partition_by:
            # Adaptive query execution coalesces small partitions and splits large ones across tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        write_dir = _DATA_PREFIX + uuid4().hex
        df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.root}/{write_dir}")
        return sorted(self._folders_of_write(write_dir), key=_parse_partition_value)

    def _folders_of_write(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self.root}/{write_dir}").names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _commit(
        self, base: Manifest, new_folders: list[str], batch: MicroBatch | None
    ) -> Table:
        batches = (
            {**base.batches, batch.stream: batch.number} if batch else base.batches
        )
        manifest = replace(base, folders=base.folders + new_folders, batches=batches)
        if manifest == self.manifest:
            _logger.info(
                "%s stays at version %d: nothing to write", self.root, self.version
            )
            return self
        return replace(self, version=self.version + 1, manifest=manifest)._publish()

    def _publish(self) -> Table:
        log_dir = Folder(self.spark, f"{self.root}/versions")
        try:
            log_dir.publish_text(
                _manifest_name(self.version), json.dumps(asdict(self.manifest))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has version {self.version}"
            ) from error
        _logger.info("%s is now at version %d", self.root, self.version)
        return self


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain Parquet with columns in `schema` order, even if some are partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(log_dir: Folder) -> int:
    """Return the latest version, or -1. Versions are contiguous, so exponential search works."""
    upper_bound = 1
    while log_dir.has(_manifest_name(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound), True, key=lambda v: not log_dir.has(_manifest_name(v))
        )
        - 1
    )


def _resolve_path(root: str, folder: str) -> str:
    return f"{root}/{folder}" if folder.startswith(_DATA_PREFIX) else folder


def _parse_partition_value(folder: str) -> int:
    try:
        return int(folder.rpartition("=")[2])
    except ValueError:
        raise ValueError(
            f"a partition must be an integer and not null: {folder}"
        ) from None
