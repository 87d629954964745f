"""A warehouse directory of Parquet tables organized into layers, with one Spark catalog namespace per layer."""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter
from typing import Literal, TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import Sheet
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import new_scratch_folder
from tallyhouse.storage.tables import (
    AppendTable,
    KeyedTable,
    MissingTableError,
    Partitions,
    SnapshotTable,
    Table,
)

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
GOLD = "gold"
AUDIT = "audit"
_VIEW_FILE = "_view.sql"

AnyTable = TypeVar("AnyTable", Table, AppendTable, SnapshotTable, KeyedTable)


def _placeholders(query: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(query) if name}


class Warehouse:
    """The tables under `location`, exposed in SQL as `<prefix><layer>.<table>`.

    Warehouses that share a catalog need different prefixes.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.location = Location(spark, location).uri
        self.prefix = prefix
        self._layers: set[str] = set()
        self._tables: dict[
            tuple[type, str, str], Table | AppendTable | SnapshotTable | KeyedTable
        ] = {}

    @classmethod
    def at(
        cls, spark: SparkSession, warehouse_or_path: WarehouseLike = None
    ) -> Warehouse:
        """Resolve an instance or path to a warehouse, or create an empty one in scratch space if neither is given."""
        if isinstance(warehouse_or_path, Warehouse):
            return warehouse_or_path
        if warehouse_or_path is None:
            return cls(
                spark, new_scratch_folder(spark), prefix=f"scratch_{uuid4().hex[:12]}_"
            )
        return cls(spark, warehouse_or_path)

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with no cached state, as after an application restart."""
        return Warehouse(self.spark, self.location, self.prefix)

    def folder(self, *path_parts: str) -> str:
        """Return the URI of a directory inside the warehouse."""
        return "/".join([self.location, *path_parts])

    def namespace(self, layer: str) -> str:
        """Get or create a layer's catalog namespace. Raise `ValueError` if it already exists at another location."""
        name = f"{self.prefix}{layer}"
        path = self.folder(layer)
        if layer not in self._layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :folder",
                {"folder": path},
            )
            actual_path = unquote(self.spark.catalog.getDatabase(name).locationUri)
            if actual_path != path:
                raise ValueError(
                    f"The namespace {name} belongs to {actual_path}; give this warehouse another prefix"
                )
            self._layers.add(layer)
        return name

    def table(self, layer: str, name: str) -> Table:
        """Return a partitioned table that is overwritten in place."""
        return self._open(Table, layer, name)

    def append_table(self, layer: str, name: str) -> AppendTable:
        """Return an append-only table."""
        return self._open(AppendTable, layer, name)

    def snapshot_table(self, layer: str, name: str) -> SnapshotTable:
        """Return a table that is overwritten atomically with a full snapshot."""
        return self._open(SnapshotTable, layer, name)

    def keyed_table(self, layer: str, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts by key."""
        return self._open(KeyedTable, layer, name, keys)

    def raw_table(self, sheet: Sheet) -> AppendTable | SnapshotTable:
        """Return the raw fact or dimension table that a sheet is loaded into."""
        return self._open(
            AppendTable if sheet.is_fact else SnapshotTable, RAW, sheet.raw_table
        )

    def read_table(self, layer: str, name: str) -> DataFrame:
        """Read the committed rows of a table or persisted view and register it in the session's catalog.

        The table type is detected from its files. Nothing is rebuilt, and an unknown name raises `MissingTableError`.
        """
        location = Location(self.spark, self.folder(layer, name))
        if not location.exists():
            raise MissingTableError(
                f"{layer}.{name} has not been stored in {self.location}"
            )
        if location.find(_VIEW_FILE):
            query = location.read_text(_VIEW_FILE)
            for model in _placeholders(query):
                self.read_table(STAGING, model)
            return self._enter_view(query, layer, name)
        keys = KeyedTable.stored_keys(location)
        candidate_tables = [
            self.snapshot_table(layer, name),
            self.append_table(layer, name),
        ]
        for table in (
            [self.keyed_table(layer, name, keys)] if keys else candidate_tables
        ):
            if table.exists():
                table.register()
                return table.read()
        return self.table(layer, name).read()

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        materialization: Literal["table", "view"] = "table",
        *,
        partitions: Partitions = None,
    ) -> DataFrame:
        """Publish `df` as a table or temporary view and read it back.

        A table keeps its existing rows until the new write commits. Temporary views have no namespace, so
        they are named `<prefix><layer>_<name>`.
        """
        if materialization == "view":
            view_name = f"{self.prefix}{layer}_{name}"
            df.createOrReplaceTempView(view_name)
            return self.spark.table(view_name)
        table = self.snapshot_table(layer, name)
        table.replace(df, partitions=partitions)
        return table.read()

    def define_view(self, query: str, layer: str, name: str) -> DataFrame:
        """Persist, register and read a view. `query` references staging tables through `{model}` placeholders."""
        view_df = self._enter_view(query, layer, name)
        location = Location(self.spark, self.folder(layer, name))
        if not location.find(_VIEW_FILE) or location.read_text(_VIEW_FILE) != query:
            location.write_text(_VIEW_FILE, query)
        return view_df

    def _enter_view(self, query: str, layer: str, name: str) -> DataFrame:
        view_name = f"{self.namespace(layer)}.{name}"
        table_names = {
            model: f"{self.namespace(STAGING)}.{model}"
            for model in _placeholders(query)
        }
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {query.format(**table_names)}"
        )
        return self.spark.table(view_name)

    def _open(
        self, table_cls: type[AnyTable], layer: str, name: str, *args
    ) -> AnyTable:
        """Return one shared instance per table so that its cached schema does not have to be read again."""
        cache_key = (table_cls, layer, name)
        if cache_key not in self._tables:
            qualified_name = f"{self.namespace(layer)}.{name}"
            self._tables[cache_key] = table_cls(
                self.spark, qualified_name, self.folder(layer, name), *args
            )
        return self._tables[cache_key]


WarehouseLike = Warehouse | str | None
