"""Parquet table abstractions, with one class per write pattern.

The files are the source of truth, so a new application can resume from the table directory alone. Every write also
registers the table in Spark's catalog for SQL users. Plain Parquet has no transactions, so data is written to a
subdirectory that readers ignore until it contains a commit marker. Each table supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import KeyProbe
from tallyhouse.storage.files import Location
from tallyhouse.storage.writing import with_row_count, write_partitioned

_MARKER = "_committed_"
_SUPERSEDES = "_supersedes_"
_KEY = "_key_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Integer partition expressions by column name. These columns are visible in SQL but are not returned by `read`.
Partitions = Mapping[str, Column] | None


class MissingTableError(LookupError):
    """Raised when reading a table that has not been written yet."""


def _rebalance_by_partition(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Spark splits skewed partitions across tasks."""
    return df.hint("rebalance", partition_by)


class Table:
    """A partitioned table with in-place partition overwrites, intended for data that a rerun can rebuild."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.location = Location(spark, path)

    def exists(self) -> bool:
        """Return whether a write has completed."""
        return bool(self.location.find("_SUCCESS"))

    def read(self) -> DataFrame:
        """Read the table, first registering it in the session's catalog if needed."""
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            if not self.exists():
                raise MissingTableError(
                    f"{self.name} has not been stored in {self.location.uri}"
                )
            catalog.createTable(self.name, self.location.uri, "parquet")
            if self.location.find("*=*"):
                catalog.recoverPartitions(self.name)
        return self.spark.table(self.name)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        observed_df, observation = with_row_count(
            _rebalance_by_partition(df, partition_by) if partition_by else df
        )
        observed_df.write.saveAsTable(
            self.name, "parquet", "overwrite", partition_by, path=self.location.uri
        )
        return observation.get["rows"]

    def replace_partitions(self, df: DataFrame, partition_by: str) -> None:
        """Overwrite the partitions present in `df`, leaving all other partitions untouched."""
        writer = _rebalance_by_partition(df, partition_by).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location.uri, "overwrite", partition_by)
        self.spark.catalog.recoverPartitions(self.name)


class _CommitMarkerTable:
    """Base class for tables whose subdirectories become visible once they contain a numbered commit marker."""

    _SUBFOLDERS: str

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.location = Location(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return bool(self._commits())

    def _commits(self) -> dict[int, str]:
        return self._marked(self._SUBFOLDERS)

    def _marked(self, pattern: str) -> dict[int, str]:
        markers = (
            path.split(f"/{_MARKER}")
            for path in self.location.find(f"{pattern}/{_MARKER}*")
        )
        return {int(commit_id): subdir for subdir, commit_id in markers}

    def _in_force(self, pattern: str) -> dict[int, str]:
        """Return the committed subdirectories that have not been superseded, keyed and ordered by commit ID."""
        commits = self._marked(pattern)
        commit_ids = {subdir: commit_id for commit_id, subdir in commits.items()}
        markers = (
            path.split(f"/{_SUPERSEDES}")
            for path in self.location.find(f"{pattern}/{_SUPERSEDES}*")
        )
        superseded = [
            range(int(first_id), commit_ids[subdir])
            for subdir, first_id in markers
            if subdir in commit_ids
        ]
        return {
            commit: commits[commit]
            for commit in sorted(commits)
            if not any(commit in ids for ids in superseded)
        }

    def _write(self, df: DataFrame, subdir: str, partitions: Partitions = None) -> int:
        path, partitions = f"{self.location.uri}/{subdir}", dict(partitions or {})
        row_count = write_partitioned(
            df.withColumns(partitions), path, list(partitions)
        )
        if partitions and not row_count:
            # Write an empty file so that a later session can still infer the schema.
            df.limit(0).write.parquet(
                "/".join([path, *(f"{name}=0" for name in partitions)])
            )
        return row_count

    def _commit(self, df: DataFrame, subdir: str, commit_id: int) -> None:
        self.location.touch(f"{subdir}/{_MARKER}{commit_id}")
        self._schema = df.schema.toNullable()

    def _enter(self, path: str, partitions: Sequence[str], *, anew: bool) -> None:
        """Register `path` and the given partitions as an external table. Dropping it does not delete any files."""
        specs = [
            [level.split("=") for level in partition.split("/")]
            for partition in partitions
        ]
        partition_columns = [name for name, _ in specs[0]] if specs else []
        columns_ddl = ", ".join(
            [
                self._stored_schema().toDDL(),
                *(f"{name} int" for name in partition_columns),
            ]
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        if anew:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet {partition_clause} LOCATION :folder",
            {"folder": path},
        )
        if partitions:
            specs_sql = " ".join(
                f"PARTITION ({partition.replace('/', ', ')})"
                for partition in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs_sql.replace(_NULL_PARTITION, 'NULL')}"
            )

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        if not subdirs:
            raise MissingTableError(
                f"{self.name} has not been stored in {self.location.uri}"
            )
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        paths = (f"{self.location.uri}/{subdir}" for subdir in subdirs)
        df = reader.parquet(*paths, recursiveFileLookup=True)
        self._schema = df.schema
        return df

    def _latest(self) -> list[str]:
        """Return a list containing the latest committed subdirectory, or an empty list if there is none."""
        return [subdir for _, subdir in sorted(self._commits().items())[-1:]]

    def _stored_schema(self) -> StructType:
        return self._schema or self._scan(self._latest()).schema


class AppendTable(_CommitMarkerTable):
    """An append-only table in which each load is committed atomically as its own partition."""

    _SUBFOLDERS = "load=*"

    def loads(self) -> list[int]:
        """Return the IDs of committed loads that have not been superseded, in ascending order."""
        return list(self._in_force(self._SUBFOLDERS))

    def read(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads, or all active loads by default."""
        return self._scan(
            [
                f"load={load_id}"
                for load_id in (self.loads() if load_ids is None else load_ids)
            ]
        )

    def append(
        self,
        df: DataFrame,
        load_id: int | None = None,
        *,
        superseding: int | None = None,
    ) -> int:
        """Append `df` as the next load and return the number of rows written.

        Streams pass their batch ID as `load_id` for idempotency: an ID that is already committed is a no-op.
        Corrections pass `superseding`: the new load atomically replaces that load and all later ones.
        """
        commits = self._commits()
        if load_id is None:
            load_id = max(commits, default=-1) + 1
        elif load_id in commits:
            return 0
        # Only the current load can be a partial write. Other uncommitted paths may be fact data that lost its marker.
        if uncommitted := set(self.location.find("[^_.]*")) - {
            *commits.values(),
            f"load={load_id}",
        }:
            raise RuntimeError(
                f"{self.location.uri} holds data that is not marked as complete: {sorted(uncommitted)}"
            )
        if commits:
            self._require_stored_columns(df)
            df = df.select(*self._stored_schema().names)
        row_count = self._write(df, f"load={load_id}")
        if superseding is not None:
            self.location.touch(f"load={load_id}/{_SUPERSEDES}{superseding}")
        self._commit(df, f"load={load_id}", load_id)
        self.register()
        return row_count

    def register(self) -> None:
        """Register the table and its active load partitions in the catalog."""
        loads = self.loads()
        self._enter(
            self.location.uri,
            [f"load={load}" for load in loads],
            anew=len(loads) < len(self._commits()),
        )

    def _require_stored_columns(self, df: DataFrame) -> None:
        expected_dtypes = {
            (field.name, field.dataType.simpleString())
            for field in self._stored_schema()
        }
        if mismatches := expected_dtypes.symmetric_difference(df.dtypes):
            raise ValueError(
                f"The rows for {self.name} differ from it in the columns {sorted(mismatches)}"
            )


class SnapshotTable(_CommitMarkerTable):
    """A table that is overwritten atomically with a full snapshot.

    Writes alternate between blue and green subdirectories, so the current snapshot is readable until the next commits.
    """

    _SUBFOLDERS = "{blue,green}"

    def version(self) -> int:
        """Return the current snapshot version, or -1 if none has been committed."""
        return max(self._commits(), default=-1)

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays valid after the next overwrite, but not after a second."""
        return self._scan(self._latest())

    def size(self) -> int:
        """Return the size of the current snapshot in bytes."""
        return sum(map(self.location.size, self._latest()))

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        partitions: Partitions = None,
    ) -> int:
        """Commit `df`, which may be derived from `read()`, as the new snapshot and return the number of rows written.

        If `version` is given and is not newer than the current version, the write is skipped.
        """
        current_version, standby_dir = self._next_turn()
        if version is not None and version <= current_version:
            return 0
        row_count = self._write(df, standby_dir, partitions)
        self._commit(
            df, standby_dir, current_version + 1 if version is None else version
        )
        self.register()
        return row_count

    def follow(
        self,
        source: AppendTable,
        transform: Callable[[DataFrame], DataFrame],
        *,
        rebuild: bool,
        partitions: Partitions = None,
    ) -> None:
        """Refresh from `source` with a row-wise `transform`, processing only new loads unless `rebuild` is set.

        Each increment is a subdirectory of the current snapshot, committed with the ID of its last source load.
        The initial load is a separate increment, so correcting later loads does not recompute it.
        """
        load_ids = source.loads()
        increments = self._additions()
        last_processed_id = max(increments.keys() & load_ids, default=-1)

        def append_loads_after(
            last_load_id: int, snapshot_dir: str, *, superseding: bool = False
        ) -> None:
            if pending_ids := [
                load_id for load_id in load_ids if load_id > last_load_id
            ]:
                df = transform(source.read(pending_ids))
                commits = self._marked(f"{snapshot_dir}/addition=*")
                subdir = f"{snapshot_dir}/addition={len(commits)}"
                self._write(df, subdir, partitions)
                if superseding:
                    self.location.touch(f"{subdir}/{_SUPERSEDES}{last_load_id + 1}")
                self._commit(df, subdir, pending_ids[-1])

        if rebuild or last_processed_id < 0:
            initial_df, (current_version, standby_dir) = (
                transform(source.read(load_ids[:1])),
                self._next_turn(),
            )
            self._write(
                initial_df, standby_dir, {"addition": lit(0), **(partitions or {})}
            )
            self.location.touch(f"{standby_dir}/addition=0/{_MARKER}{load_ids[0]}")
            append_loads_after(load_ids[0], standby_dir)
            self._commit(initial_df, standby_dir, current_version + 1)
        else:
            append_loads_after(
                last_processed_id,
                self._present(),
                superseding=last_processed_id < max(increments),
            )
        self.register()

    def register(self) -> None:
        """Point the catalog entry at the current snapshot."""
        active_dir = self._present()
        leaf_dirs = [
            leaf
            for subdir in self._latest()
            for leaf in self.location.find(f"{subdir}/*=*") or [subdir]
        ]
        partitions = [
            leaf.removeprefix(f"{active_dir}/")
            for leaf in leaf_dirs
            if leaf != active_dir
        ]
        path = f"{self.location.uri}/{active_dir}"
        catalog = self.spark.catalog
        if (
            not partitions
            and catalog.tableExists(self.name)
            and self.spark.table(self.name).schema == self._schema
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION :folder", {"folder": path}
            )
        else:
            self._enter(path, partitions, anew=True)

    def _present(self) -> str | None:
        commits = self._commits()
        return commits[max(commits)] if commits else None

    def _next_turn(self) -> tuple[int, str]:
        """Return the current version and the standby subdirectory for the next write."""
        return self.version(), "green" if self._present() == "blue" else "blue"

    def _additions(self) -> dict[int, str]:
        return self._in_force(f"{self._present()}/addition=*")

    def _latest(self) -> list[str]:
        return list(self._additions().values()) or super()._latest()


class KeyedTable:
    """A large merge-on-read table with one row per non-null key, designed for small upserts.

    A full rewrite on every upsert would scale with the table's history. Instead, changes go to a small table
    (`recent`) that overrides the base table (`settled`) and is compacted into it above a quarter of the base size.
    """

    FOLD_AT = 0.25

    def __init__(self, spark: SparkSession, name: str, path: str, keys: Sequence[str]):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.location = Location(spark, path)
        self.settled = SnapshotTable(spark, f"{name}_settled", f"{path}/settled")
        self.recent = SnapshotTable(spark, f"{name}_recent", f"{path}/recent")

    @staticmethod
    def stored_keys(location: Location) -> list[str]:
        """Return the key columns of the keyed table at `location`, or an empty list if there is no such table."""
        return [name.removeprefix(_KEY) for name in location.find(f"{_KEY}*")]

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return self.settled.exists()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_df = self.settled.read()
        return (
            self._override(base_df, self.recent.read())
            if self.recent.exists()
            else base_df
        )

    def read_keys(self, wanted: DataFrame) -> DataFrame:
        """Return rows whose key is in `wanted`. Both underlying tables are prefiltered to avoid a full shuffle."""
        probe = KeyProbe(wanted, self.keys)
        matched_df = probe.narrow(self.settled.read())
        if self.recent.exists():
            matched_df = self._override(matched_df, probe.narrow(self.recent.read()))
        if not probe.exact:
            matched_df = matched_df.join(
                wanted.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        # Rebalance because the Spark 4.1 planner can wrongly assume that the union is partitioned by key.
        return matched_df.hint("rebalance")

    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert `df`, which must contain one row per key."""
        if self.recent.exists():
            self.recent.replace(self._override(self.recent.read(), df))
            if self.recent.size() > self.FOLD_AT * self.settled.size():
                self.fold()
        elif self.exists():
            self.recent.replace(df)
        else:
            for key in self.keys:
                self.location.write_text(f"{_KEY}{key}", "")
            self.settled.replace(df)
        self.register()

    def register(self) -> None:
        """Register both underlying tables in the catalog, plus a merged view under this table's name."""
        self.settled.register()
        columns = ", ".join(
            f"`{column}`" for column in self.spark.table(self.settled.name).columns
        )
        query = f"SELECT {columns} FROM {self.settled.name}"
        if self.recent.exists():
            self.recent.register()
            recent = self.recent.name
            query += f" ANTI JOIN {recent} USING ({', '.join(self.keys)}) UNION ALL SELECT {columns} FROM {recent}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def fold(self) -> None:
        """Compact recent changes into the base table. An interruption can leave them in both, which is harmless."""
        self.settled.replace(self.read())
        self.recent.replace(self.settled.read().limit(0))

    def _override(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            base_df.join(updates_df.select(*self.keys), self.keys, "left_anti")
        )
