"""Read and write relational database tables over JDBC.

Spark commits each partition of a JDBC write separately, so a failed write would leave a partial load
and a retried task would insert duplicates. Rows are therefore written to a staging table first, then
published to the target table in a single transaction once the row count is verified.

A table's first column is treated as its key. It is indexed and used to range-partition reads.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from threading import RLock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, isnull

from tallyhouse.schemas import Sheet
from tallyhouse.storage.scratch import materialize_with_metrics, new_scratch_folder

URL_SETTING = "spark.tallyhouse.database.url"
BATCH_ROWS = 500
CONNECTIONS, IN_PROCESS_CONNECTIONS = 8, 4

# Some databases store strings as CLOBs, which cannot be compared or indexed.
_TEXT_KEY_TYPE = "VARCHAR(32672)"
# JDBC type codes for LONGVARCHAR, BLOB and CLOB.
_UNORDERED_TYPES = (-1, 2004, 2005)
_MAX_WRITE_ATTEMPTS = 3


def write_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    mode: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write rows to a database table in parallel, in batches of 500."""
    rows.write.option("batchsize", BATCH_ROWS).options(**(options or {})).jdbc(
        url, table, mode
    )


class Database:
    """A schema in the database at `url`, created if missing. At most `connections` tasks access a table concurrently.

    `options` are JDBC options such as `user` and `password`. The JDBC driver jar must be on Spark's
    classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str = "raw",
        connections: int = CONNECTIONS,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.connections = connections
        self.options = {"fetchsize": "10000", **(options or {})}
        self.dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        # Serialize table loads, since concurrent changes to the database catalog can deadlock.
        self.turn = RLock()
        if not self._has_schema():
            self.execute(f"CREATE SCHEMA {schema}")

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        url: str | None = None,
        schema: str = "raw",
        connections: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Database:
        """Connect to `url`, defaulting to `spark.tallyhouse.database.url` and then to an in-process database."""
        if url := url or spark.conf.get(URL_SETTING, None):
            return cls(spark, url, schema, connections or CONNECTIONS, options)
        return cls.in_process(
            spark, schema, connections or IN_PROCESS_CONNECTIONS, options
        )

    @classmethod
    def in_process(
        cls,
        spark: SparkSession,
        schema: str = "raw",
        connections: int = IN_PROCESS_CONNECTIONS,
        options: Mapping[str, str] | None = None,
    ) -> Database:
        """Create an empty Derby database embedded in the driver JVM. It opens no port, so it requires local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Executors cannot reach an in-process database; set {URL_SETTING}"
            )
        scheme, _, scratch_dir = new_scratch_folder(spark).partition(":")
        if scheme == "file":
            spark._jvm.System.getProperties().putIfAbsent(
                "derby.stream.error.file", f"{scratch_dir}/derby.log"
            )
        name = (
            f"{scratch_dir}/database" if scheme == "file" else f"memory:{uuid4().hex}"
        )
        database = cls(
            spark, f"jdbc:derby:{name};create=true", schema, connections, options
        )
        # Disable the lock timeout: a large insert locks the whole table, and other tasks must wait for it.
        database.execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
        )
        return database

    def with_schema(self, schema: str) -> Database:
        """Return a handle to another schema in the same database."""
        return Database(self.spark, self.url, schema, self.connections, self.options)

    def table(self, name: str) -> DatabaseTable:
        """Return a handle to a table in this schema. The table need not exist yet."""
        return DatabaseTable(self, name)

    def raw_table(self, sheet: Sheet) -> DatabaseTable:
        """Return the sheet's target table in the star schema."""
        return self.table(sheet.raw_table)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for sql in statements:
                jdbc_statement.executeUpdate(sql)

    def rename_table(self, table: str, new_name: str) -> None:
        """Rename a table in this schema. Derby requires its own syntax."""
        if self.url.startswith("jdbc:derby:"):
            self.execute(f"RENAME TABLE {self.schema}.{table} TO {new_name}")
        else:
            self.execute(f"ALTER TABLE {self.schema}.{table} RENAME TO {new_name}")

    def count_rows(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        with self._query(f"SELECT count(*) FROM {table}") as result:
            result.next()
            return result.getLong(1)

    def key_ranges(self, table: str) -> list[str]:
        """Return disjoint key range predicates covering all rows, at most one per connection, in database key order."""
        with self._query(f"SELECT * FROM {table} WHERE 1 = 0") as result:
            metadata = result.getMetaData()
            key, is_sortable = (
                metadata.getColumnName(1),
                metadata.getColumnType(1) not in _UNORDERED_TYPES,
            )
        key, stride = self.dialect.quoteIdentifier(key), max(
            self.count_rows(table) // self.connections, BATCH_ROWS
        )
        bounds: list[str] = []
        while is_sortable and len(bounds) < self.connections - 1:
            where = f"{key} > {bounds[-1]}" if bounds else f"{key} IS NOT NULL"
            sql = f"SELECT {key} FROM {table} WHERE {where} ORDER BY {key} OFFSET {stride} ROWS FETCH FIRST 1 ROW ONLY"
            with self._query(sql) as result:
                if not result.next():
                    break
                bounds.append(self.dialect.compileValue(result.getObject(1)))
        if not bounds:
            return ["1 = 1"]
        inner_ranges = (
            f"{key} > {low} AND {key} <= {high}"
            for low, high in zip(bounds, bounds[1:])
        )
        return [
            f"{key} IS NULL OR {key} <= {bounds[0]}",
            *inner_ranges,
            f"{key} > {bounds[-1]}",
        ]

    def has_table(self, table: str) -> bool:
        """Check the database catalog for the table, so that a failed query is never mistaken for a missing table."""
        with self._transaction() as connection:
            catalog = connection.getMetaData()
            schema, table = (
                self._as_stored(catalog, name) for name in (self.schema, table)
            )
            with closing(catalog.getTables(None, schema, table, None)) as result:
                return result.next()

    def _has_schema(self) -> bool:
        with self._transaction() as connection:
            catalog = connection.getMetaData()
            with closing(
                catalog.getSchemas(None, self._as_stored(catalog, self.schema))
            ) as result:
                return result.next()

    @staticmethod
    def _as_stored(catalog: JavaObject, name: str) -> str:
        return name.upper() if catalog.storesUpperCaseIdentifiers() else name

    @contextmanager
    def _query(self, sql: str) -> Iterator[JavaObject]:
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            yield jdbc_statement.executeQuery(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self.options)
        with self.turn, closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class DatabaseTable:
    """A table in a `Database`, with the same load interface as a warehouse table."""

    def __init__(self, database: Database, table: str):
        self.database = database
        self.table = table
        self.name = f"{database.schema}.{table}"

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.database.has_table(self.table)

    def read(self) -> DataFrame:
        """Read the table. Keys are compared in Spark, since some databases ignore trailing spaces."""
        database = self.database
        predicates = database.key_ranges(self.name)
        return database.spark.read.jdbc(
            database.url, self.name, predicates=predicates, properties=database.options
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and return the number of rows written. Dependent views are preserved."""
        with self.database.turn:
            return self._load(rows, f"DELETE FROM {self.name}")

    def append(self, rows: DataFrame) -> int:
        """Append `rows` and return the number of rows written."""
        with self.database.turn:
            return self._load(rows)

    def _load(self, rows: DataFrame, *pre_statements: str) -> int:
        database = self.database
        # Materialize once at full parallelism, since the JDBC write coalesces to one partition per connection.
        rows, metrics = materialize_with_metrics(
            rows, rows=count("*"), keyless=count_if(isnull(rows.columns[0]))
        )
        stage = DatabaseTable(database, f"{self.table}_{uuid4().hex[:12]}")
        try:
            stage._fill(rows, metrics["rows"], metrics["keyless"])
            if self.exists():
                cols = ", ".join(map(database.dialect.quoteIdentifier, rows.columns))
                database.execute(
                    *pre_statements,
                    f"INSERT INTO {self.name} ({cols}) SELECT {cols} FROM {stage.name}",
                )
            else:
                key = database.dialect.quoteIdentifier(rows.columns[0])
                database.execute(
                    f"CREATE INDEX {stage.table}_key ON {stage.name} ({key})"
                )
                database.rename_table(stage.table, self.table)
            return metrics["rows"]
        finally:
            if stage.exists():
                database.execute(f"DROP TABLE {stage.name}")

    def _fill(self, rows: DataFrame, row_count: int, keyless: int) -> None:
        database, (key, key_type) = self.database, rows.dtypes[0]
        options = database.options | {"numPartitions": str(database.connections)}
        type_options = (
            {"createTableColumnTypes": f"`{key}` {_TEXT_KEY_TYPE}"}
            if key_type == "string"
            else {}
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            write_jdbc(
                rows.filter(isnotnull(key)),
                database.url,
                self.name,
                "overwrite",
                options | type_options,
            )
            if keyless:
                # Omit the key column: Spark would bind a null key as a CLOB, which Derby rejects for this column.
                write_jdbc(
                    rows.filter(isnull(key)).drop(key),
                    database.url,
                    self.name,
                    "append",
                    options,
                )
            if database.count_rows(self.name) == row_count:
                return
        raise RuntimeError(
            f"{self.name} did not receive exactly {row_count} rows in {_MAX_WRITE_ATTEMPTS} attempts"
        )
