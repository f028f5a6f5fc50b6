"""Versioned tables stored as plain directories of Parquet, ORC or other files that any tool can read by path.

Overwriting a directory in place deletes the old data before the new data is durable. Instead, Spark writes to a hidden
staging directory, a version file records the commit, and only then are directories renamed into and out of place::

    TABLE/year=2024/month=3/part-....parquet       current data (the only copy)
    TABLE/_staged/ID/                              an in-progress write
    TABLE/_retired/since=7/year=2024/month=3/      data that was current from version 7 until it was replaced
    TABLE/_versions/00000008.json

A job that fails during the Spark write leaves the table unchanged, and interrupted renames are completed the next time
the table is opened through this module. Nothing is ever deleted; see :meth:`Table.unused_folders`. Concurrent writers
are not supported.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    expr,
    lit,
    split,
    substring_index,
    when,
    zeroifnull,
)

from civistrata.sources.files import Location

DEFAULT_FORMAT = "parquet"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMetadata = Mapping[str, Any]


class SchemaMismatchError(ValueError):
    """Raised when a write does not match the table's schema or partition columns."""


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table; ``base`` is the version number of the last full overwrite.

    ``since`` and ``changed`` map a partition such as ``year=2024/month=3`` to the versions that first and last wrote
    its current rows. An unpartitioned table has a single partition named by the empty string. ``notes`` holds commit
    metadata, which lets jobs record their progress atomically with their data.
    """

    number: int
    base: int
    file_format: str
    columns: dict[str, str]
    partition_by: list[str]
    since: dict[str, int]
    changed: dict[str, int]
    notes: dict[str, Any]
    staged: str | None = None


def partition_name_column(partition_columns: Sequence[str]) -> Column:
    """Return each row's Hive-style partition name. Values are not escaped, so they must be numbers or plain words."""
    segments = (
        f"'{name}=' || ifnull(string(`{name}`), '{NULL_PARTITION}')"
        for name in partition_columns
    )
    return expr(" || '/' || ".join(segments) or "''")


def build_partition_filter(
    partition_columns: Sequence[str], partitions: Collection[str]
) -> Column:
    """Build a filter for ``partitions`` that uses only partition columns, so Spark can prune at planning time."""
    return array_contains(
        split(lit(",".join(sorted(partitions))), ","),
        partition_name_column(partition_columns),
    )


def list_partitions(df: DataFrame, partition_columns: Sequence[str]) -> list[str]:
    """Return the distinct partition names of the rows in ``df``."""
    return [
        name
        for (name,) in df.select(*partition_columns)
        .distinct()
        .select(partition_name_column(partition_columns))
        .collect()
    ]


def _file_version_column() -> Column:
    """Return the version that added the row's source file to an existing directory, or 0 for other files."""
    prefix = substring_index("_metadata.file_name", "-", 1)
    # Skip the cast for Spark's default file names, which most files have: a failed cast costs an exception per row.
    return zeroifnull(when(prefix != "part", prefix).try_cast("long"))


class Table:
    """A versioned table at a path. Externally written directories and Delta tables are supported read-only.

    ``file_format`` is passed to Spark's writer on create or overwrite. If omitted, the existing format is kept.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str | None = None):
        self.spark, self.file_format = spark, file_format
        self._root = Location(spark, path)
        self._versions = self._root / "_versions"
        self.path = self._root.path

    def exists(self) -> bool:
        """Return whether the path has a committed version or data files to read."""
        return bool(self._versions.names() or self._root.names())

    def version(self, number: int | None = None) -> TableVersion | None:
        """Return the given version (the current one by default), or None if nothing has been committed."""
        file_names = (
            self._versions.names() if number is None else [f"{number:08d}.json"]
        )
        snapshot = (
            TableVersion(**json.loads((self._versions / file_names[-1]).read_text()))
            if file_names
            else None
        )
        if snapshot and number is None:
            self._settle(snapshot)
        return snapshot

    def note(self, key: str, default: Any = None) -> Any:
        """Return a commit metadata value from the current version."""
        current = self.version()
        return current.notes.get(key, default) if current else default

    def overwrite_format(self) -> str:
        """Return the file format that :meth:`overwrite` will use."""
        current = self.version()
        return self.file_format or (current.file_format if current else DEFAULT_FORMAT)

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally restricted to the given partitions.

        As with any directory scan, the result must be consumed before a later write replaces those partitions.
        """
        current = self.version()
        if current is None:
            # A Delta table's directory also holds files from old versions, which a Parquet scan would pick up.
            is_delta = (self._root / "_delta_log").exists()
            return self.spark.read.load(
                self.path, "delta" if is_delta else self.file_format or DEFAULT_FORMAT
            )
        snapshot = (
            current if version in (None, current.number) else self.version(version)
        )
        requested = {
            name: since
            for name, since in snapshot.since.items()
            if partitions is None or name in partitions
        }
        active = [
            name
            for name, since in requested.items()
            if current.since.get(name) == since
        ]
        retired = [
            f"since={since}/{name}".rstrip("/")
            for name, since in requested.items()
            if name not in active
        ]

        version_filter = (
            lit(True)
            if snapshot is current
            else _file_version_column() <= snapshot.number
        )
        partition_filter = (
            build_partition_filter(snapshot.partition_by, active)
            if len(active) < len(current.since)
            else lit(True)
        )
        active_df = self._scan(
            snapshot,
            self.path,
            [self.path] if active else [],
            version_filter & partition_filter,
        )
        if not retired:
            return active_df
        retired_root = f"{self.path}/_retired"
        retired_paths = sorted(
            {f"{retired_root}/{name.split('/')[0]}" for name in retired}
        )
        partition_filter = build_partition_filter(
            ["since", *snapshot.partition_by], retired
        )
        return active_df.union(
            self._scan(
                snapshot,
                retired_root,
                retired_paths,
                version_filter & partition_filter,
                since="long",
            )
        )

    def read_appended_after(self, version: int) -> DataFrame:
        """Read the current rows of an unpartitioned table that were written after ``version``."""
        return self._scan(
            self.version(), self.path, [self.path], _file_version_column() > version
        )

    def changed_partitions(
        self, from_version: int, to_version: int | None = None
    ) -> list[str]:
        """Return the partitions whose files differ between two versions."""
        before = self.version(from_version).changed
        after = self.version(to_version).changed
        return sorted(
            name
            for name in before.keys() | after.keys()
            if before.get(name) != after.get(name)
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List directories not needed by the latest ``keep_versions`` versions, including orphans from failed jobs."""
        current = self.version()
        staging_root = self._root / "_staged"
        retired_root = self._root / "_retired"
        staging_paths = [(staging_root / name).path for name in staging_root.names()]
        if current is None:
            return staging_paths
        retained_versions = range(
            max(1, current.number - keep_versions + 1), current.number + 1
        )
        referenced_dirs = {
            f"since={since}/{name}".rstrip("/")
            for n in retained_versions
            for name, since in self.version(n).since.items()
        }
        retired_dirs = retired_root.folders(1 + len(current.partition_by))
        return staging_paths + [
            (retired_root / name).path
            for name in retired_dirs
            if name not in referenced_dirs
        ]

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
        balance: bool = True,
    ) -> None:
        """Replace all rows and commit metadata. With ``balance=False``, files follow the partitioning of ``df``."""
        previous = self._accept(df, partition_by)
        reset_snapshot = replace(
            previous,
            base=previous.number + 1,
            file_format=self.file_format or previous.file_format,
            notes={},
        )
        self._commit(reset_snapshot, df, previous.since, notes, balance)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append rows and merge ``notes`` into the commit metadata."""
        self._commit(self._accept(df, partition_by), df, (), notes, balance=True)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        notes: CommitMetadata | None = None,
        balance: bool = True,
    ) -> None:
        """Drop ``partitions`` and append ``df`` in a single commit. The new rows may belong to any partition."""
        self._commit(self._accept(df), df, partitions, notes, balance)

    def export(self, path: str, file_format: str = DEFAULT_FORMAT) -> None:
        """Copy the current rows to a new directory in any format that the session can write."""
        current = self.version()
        self.read().write.save(
            path, file_format, partitionBy=current.partition_by if current else None
        )

    def _scan(
        self,
        snapshot: TableVersion,
        base_path: str,
        paths: list[str],
        condition: Column,
        **extra_columns: str,
    ) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in (snapshot.columns | extra_columns).items()
        )
        df = self.spark.read.load(
            paths, snapshot.file_format, schema, basePath=base_path
        )
        return df.filter(condition).selectExpr(
            *(f"`{name}`" for name in snapshot.columns)
        )

    def _accept(
        self, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> TableVersion:
        """Validate the schema and partition columns of a write, and return the version it builds on."""
        current = self.version()
        if current is None:
            if self._root.names():
                raise FileExistsError(
                    f"{self.path} holds files that were not written as a table"
                )
            file_format = self.file_format or DEFAULT_FORMAT
            return TableVersion(
                0, 1, file_format, dict(df.dtypes), list(partition_by or ()), {}, {}, {}
            )
        if schema_diff := set(df.dtypes) ^ set(current.columns.items()):
            raise SchemaMismatchError(
                f"the rows and the table {self.path} differ in {sorted(schema_diff)}"
            )
        if partition_by is not None and list(partition_by) != current.partition_by:
            raise SchemaMismatchError(
                f"{self.path} is partitioned by {current.partition_by}, not {list(partition_by)}"
            )
        return current

    def _commit(
        self,
        previous: TableVersion,
        df: DataFrame,
        dropped_partitions: Collection[str],
        notes: CommitMetadata | None,
        balance: bool,
    ) -> None:
        next_version = previous.number + 1
        staging_dir = f"_staged/{next_version}-{uuid.uuid4().hex[:12]}"
        if balance and previous.partition_by:
            # Rebalance so each small partition is written as one file and adaptive execution can split large ones.
            df = df.hint("rebalance", *previous.partition_by)
        df.write.save(
            f"{self.path}/{staging_dir}",
            previous.file_format,
            partitionBy=previous.partition_by,
        )

        written_partitions = dict.fromkeys(
            (self._root / staging_dir).folders(len(previous.partition_by)), next_version
        )
        retained_partitions = [
            name for name in previous.since if name not in dropped_partitions
        ]
        snapshot = replace(
            previous,
            number=next_version,
            since=written_partitions
            | {name: previous.since[name] for name in retained_partitions},
            changed={name: previous.changed[name] for name in retained_partitions}
            | written_partitions,
            notes={**previous.notes, **(notes or {})},
            staged=staging_dir,
        )
        self._versions.add_file(
            f"{next_version:08d}.json", json.dumps(asdict(snapshot))
        )
        self._settle(snapshot)

    def _settle(self, snapshot: TableVersion) -> None:
        """Complete any pending renames for a committed version. Each rename is safe to retry."""
        staging_dir = self._root / snapshot.staged
        prefix = f"{snapshot.number}-"
        if not staging_dir.exists():
            return
        previous_partitions = (
            self.version(snapshot.number - 1).since if snapshot.number > 1 else {}
        )
        for partition, since in previous_partitions.items():
            if snapshot.since.get(partition) == since:
                continue
            retired_dir = self._root / f"_retired/since={since}/{partition}"
            if not partition:
                for file in self._root.names():
                    if not file.startswith(prefix):
                        (self._root / file).move_to(retired_dir / file)
            elif not retired_dir.exists():
                (self._root / partition).move_to(retired_dir)
        staging_dir.merge_into(self._root, len(snapshot.partition_by), prefix)
        staging_dir.move_to(self._root / f"{snapshot.staged}.done")
