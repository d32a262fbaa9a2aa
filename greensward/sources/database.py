"""Read and write layers over JDBC, storing geometry as WKB in EPSG:4326."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.errors import DataError
from greensward.functions.geometry import LON_LAT
from greensward.operators.crs import reproject
from greensward.operators.shapes import from_wkb, to_wkb
from greensward.runtime import is_single_machine, save_and_reload

URL_SETTING = "spark.greensward.database.url"

_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` holds additional Spark JDBC options, such as ``user``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.greensward.database.url``.

        If it is unset, a local-mode session falls back to an embedded in-memory Derby database,
        which opens no port and is not visible to other processes.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:greensward;create=true")

    def replace_table(self, layer: DataFrame, table: str, key: str) -> int:
        """Overwrite ``table`` with the layer, index it on ``key`` and return the row count.

        Rows are loaded into a staging table. After its row count is validated, it is swapped in
        within a single transaction, so a failed load leaves the existing table unchanged.
        """
        encoded = save_and_reload(to_wkb(reproject(layer, LON_LAT)))
        name = table.rpartition(".")[2]
        suffix = uuid.uuid4().hex[:8]
        staging = f"{table}_{suffix}"
        with closing(_Connection(layer.sparkSession, self)) as connection:
            try:
                loaded_count = self._load(encoded, staging, key, connection)
                column = connection.dialect.quoteIdentifier(key)
                connection.transact(
                    f"CREATE INDEX {name}_{suffix}_key ON {staging} ({column})"
                )
                connection.transact(
                    *connection.dropping(table), connection.renaming(staging, name)
                )
            finally:
                connection.transact(*connection.dropping(staging))
        return loaded_count

    def read_layer_table(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read the full table in parallel, range-partitioned on the string or integer ``key``.

        The database computes evenly spaced partition bounds, so they follow its own sort order.
        """
        with closing(_Connection(spark, self)) as connection:
            column = connection.dialect.quoteIdentifier(key)
            key_count = connection.value(f"SELECT COUNT({column}) FROM {table}")
            key_sql = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
            offsets = {
                key_count * i // self.connections for i in range(self.connections)
            } - {0}
            queries = (
                f"{key_sql} OFFSET {n} ROWS FETCH FIRST 1 ROWS ONLY"
                for n in sorted(offsets)
            )
            bounds = [
                connection.dialect.compileValue(connection.value(query))
                for query in queries
            ]
        ranges = [
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        if bounds:
            ranges += [
                f"{column} < {bounds[0]} OR {column} IS NULL",
                f"{column} >= {bounds[-1]}",
            ]
        # Without a fetch size, some databases return a task's entire result set at once.
        options = {"fetchsize": "1000", **self.options}
        df = spark.read.jdbc(
            self.url, table, predicates=ranges or None, properties=options
        )
        return from_wkb(df, "geometry", LON_LAT)

    def _load(
        self, df: DataFrame, staging: str, key: str, connection: _Connection
    ) -> int:
        """Load the staging table, retrying on a row count mismatch.

        A task that fails just after committing is rerun and inserts duplicates, which the count
        check detects.
        """
        options = {**self.options, "url": self.url, "dbtable": staging}
        if dict(df.dtypes)[key] == "string":
            max_key_bytes = df.select(F.max(F.octet_length(key))).first()[0] or 0
            options["createTableColumnTypes"] = (
                f"`{key}` VARCHAR({max(max_key_bytes, 255)})"
            )
        expected_count = df.count()
        for _ in range(_LOAD_ATTEMPTS):
            df.coalesce(self.connections).write.save(
                format="jdbc", mode="overwrite", **options
            )
            loaded_count = connection.value(f"SELECT COUNT(*) FROM {staging}")
            if loaded_count == expected_count:
                return loaded_count
        raise DataError(
            f"{staging} held {loaded_count} rows after loading {expected_count}"
        )


class _Connection:
    """A JDBC connection for DDL and scalar queries. Bulk reads and writes go through Spark."""

    def __init__(self, spark: SparkSession, database: Database):
        sql = spark._jvm.org.apache.spark.sql
        extra_options = dict(database.options)
        options = sql.execution.datasources.jdbc.JDBCOptions(
            database.url, "unused", spark._jvm.PythonUtils.toScalaMap(extra_options)
        )
        self.dialect = sql.jdbc.JdbcDialects.get(database.url)
        self._is_derby = database.url.startswith("jdbc:derby:")
        self._jdbc = self.dialect.createConnectionFactory(options).apply(-1)
        self._jdbc.setAutoCommit(False)

    def close(self) -> None:
        self._jdbc.close()

    def value(self, query: str) -> int | str | None:
        try:
            result = self._jdbc.createStatement().executeQuery(query)
            return result.getObject(1) if result.next() else None
        finally:
            self._jdbc.rollback()

    def transact(self, *statements: str) -> None:
        try:
            for statement in statements:
                self._jdbc.createStatement().executeUpdate(statement)
            self._jdbc.commit()
        finally:
            self._jdbc.rollback()

    def dropping(self, table: str) -> list[str]:
        """Return the DROP statement for ``table`` in a list, or ``[]`` if it does not exist."""
        try:
            self.value(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            return []
        return [f"DROP TABLE {table}"]

    def renaming(self, table: str, new_name: str) -> str:
        if self._is_derby:
            return f"RENAME TABLE {table} TO {new_name}"
        return f"ALTER TABLE {table} RENAME TO {new_name}"
