"""JDBC sink for the external SQL database used by reporting tools."""

from __future__ import annotations

import math
import secrets
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.session import run_in_parallel, is_local_mode
from aulario.storage import create_scratch_folder

_OPTION_PREFIX = "spark.aulario.jdbc."
_MAX_LOAD_ATTEMPTS = 3

# Maximum VARCHAR length in Derby and Db2.
DEFAULT_CODE_WIDTH = 32_672


class SqlDatabase:
    """A SQL database accessed through JDBC.

    Executors load staging tables in parallel. Readers see changes only after a single short transaction
    publishes the staged rows. DataFrames are counted before they are written, so materialize expensive
    ones first.

    Column types never depend on the data. String columns listed in ``code_columns`` are created as
    ``VARCHAR(code_width)``, which every database can compare, group and index; a longer value fails the
    load before anything changes. All other string columns use the database's unbounded text type.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections_per_table: int = 8,
        code_width: int = DEFAULT_CODE_WIDTH,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections_per_table = connections_per_table
        self.code_width = code_width
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    @classmethod
    def of_session(cls, spark: SparkSession, url: str | None = None) -> SqlDatabase:
        """Return the database at ``url`` or at the JDBC URL in the session config.

        If neither is set, a new embedded database is created (local mode only). Options other than
        the URL, such as ``spark.aulario.jdbc.user``, are passed as connection properties.
        """
        options = spark.conf.getAll.items()
        properties = {
            key.removeprefix(_OPTION_PREFIX): value
            for key, value in options
            if key.startswith(_OPTION_PREFIX)
        }
        configured_url = properties.pop("url", None)
        if url or configured_url:
            return cls(spark, url or configured_url, properties)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_OPTION_PREFIX}url: executors can't reach an embedded database"
            )
        folder = urlparse(create_scratch_folder(spark, "derby").uri).path
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(
            spark, f"jdbc:derby:{folder}/reports;create=true", connections_per_table=1
        )

    def row_count(self, table: str) -> DataFrame:
        """Return a single-row DataFrame with the table's ``row_count``, computed in the database."""
        query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
        count_df = self.spark.read.jdbc(self.url, query, properties=self.properties)
        return count_df.select(count_df[0].cast("bigint").alias("row_count"))

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table or view.

        ``partition_column`` should be a code column whose values usually end in a digit. If given, the
        read uses 11 partitions: one per trailing digit and one for nulls and all other values.
        """
        predicates = None
        if partition_column:
            digit_predicates = [
                f"{self._quoted(partition_column)} LIKE '%{digit}'"
                for digit in range(10)
            ]
            predicates = [
                *digit_predicates,
                f"{self._quoted(partition_column)} IS NULL OR NOT ({' OR '.join(digit_predicates)})",
            ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def replace_tables(
        self,
        tables: Mapping[str, DataFrame],
        indexed: str | None = None,
        code_columns: Collection[str] = (),
        views: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically replace ``tables`` and their ``views`` by name, with an index on the ``indexed`` column.

        View queries must use double quotes around column names.
        """
        existing_names, views = self._table_names(), views or {}

        def load_table(df: DataFrame, table: str) -> None:
            with self._staged(df) as staging_table:
                create_statement = self._create(table, df, {indexed, *code_columns})
                self._execute(
                    create_statement,
                    f"INSERT INTO {table} SELECT * FROM {staging_table}",
                )
            if indexed:
                self._execute(
                    f"CREATE INDEX {table}_key ON {table} ({self._quoted(indexed)})"
                )

        quote = self._quoted("")[0]
        with self._staging_names(tables) as staging_names:
            run_in_parallel(
                self.spark,
                *(
                    partial(load_table, df, staging_names[name])
                    for name, df in tables.items()
                ),
            )
            self._execute(
                *(
                    f"DROP VIEW {name}"
                    for name in views
                    if name.lower() in existing_names
                ),
                *(
                    f"DROP TABLE {name}"
                    for name in tables
                    if name.lower() in existing_names
                ),
                *(self._rename(staging_names[name], name) for name in tables),
                *(
                    f"CREATE VIEW {name} AS " + query.replace('"', quote)
                    for name, query in views.items()
                ),
            )

    def upsert(
        self, table: str, df: DataFrame, key: str, code_columns: Collection[str] = ()
    ) -> None:
        """Upsert whole rows from ``df`` by ``key``, creating the table with that primary key if needed."""
        create_statements = (
            []
            if table.lower() in self._table_names()
            else [self._create(table, df, {key, *code_columns}, key)]
        )
        columns = ", ".join(map(self._quoted, self._column_names(df)))
        with self._staged(df) as staging_table:
            staging_key = self._quoted(f"c{df.columns.index(key)}")
            self._execute(
                *create_statements,
                f"DELETE FROM {table} WHERE {self._quoted(key)} IN "
                f"(SELECT CAST({staging_key} AS VARCHAR({self.code_width})) FROM {staging_table})",
                f"INSERT INTO {table} ({columns}) SELECT * FROM {staging_table}",
            )

    @contextmanager
    def _staging_names(self, tables: Iterable[str]) -> Iterator[dict[str, str]]:
        """Yield a unique staging name for each table, dropping any leftover staging tables on exit."""
        staging_names = {
            name: f"{name}_{secrets.token_hex(4)}".lower() for name in tables
        }
        try:
            yield staging_names
        finally:
            leftover_tables = self._table_names().intersection(staging_names.values())
            self._execute(*(f"DROP TABLE {name}" for name in leftover_tables))

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table with Spark's default types and numbered columns, and yield its name.

        A task that is lost after committing is retried and can write duplicates, so the row count is
        verified after the load.
        """
        df = _nullify_non_finite(
            df.toDF(*(f"c{position}" for position in range(len(df.columns))))
        )
        expected_count = df.count()
        writer = df.write.options(
            numPartitions=self.connections_per_table, batchsize=10_000
        )
        with self._staging_names(["staged"]) as staging_names:
            table = staging_names["staged"]
            for _ in range(_MAX_LOAD_ATTEMPTS):
                writer.jdbc(self.url, table, "overwrite", self.properties)
                if self.row_count(table).first().row_count == expected_count:
                    break
            else:
                raise RuntimeError(
                    f"{table} doesn't hold the {expected_count} rows that were written to it"
                )
            yield table

    def _create(
        self,
        table: str,
        df: DataFrame,
        code_columns: Collection[str],
        key: str | None = None,
    ) -> str:
        """Build a CREATE TABLE statement using only the schema of ``df``."""
        spark_jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        definitions = []
        for name, (source_name, dtype), field in zip(
            self._column_names(df), df.dtypes, df._jdf.schema().fields()
        ):
            default_type = spark_jdbc.JdbcUtils.getJdbcType(
                field.dataType(), self._dialect
            ).databaseTypeDefinition()
            sql_type = (
                f"VARCHAR({self.code_width})"
                if dtype == "string" and source_name in code_columns
                else default_type
            )
            definitions.append(
                f"{self._quoted(name)} {sql_type}{' NOT NULL PRIMARY KEY' * (source_name == key)}"
            )
        return f"CREATE TABLE {table} ({', '.join(definitions)})"

    def _column_names(self, df: DataFrame) -> list[str]:
        """Return the column names, truncating any over the database's limit and appending their position."""
        with self._connect() as connection:
            max_length = connection.getMetaData().getMaxColumnNameLength() or math.inf
        return [
            (
                name
                if len(name.encode()) <= max_length
                else f"{name.encode()[: max_length - 6].decode(errors='ignore')}_{position}"
            )
            for position, name in enumerate(df.columns, start=1)
        ]

    def _quoted(self, name: str) -> str:
        quote = self._dialect.quoteIdentifier("")[0]
        return quote + name.replace(quote, quote * 2) + quote

    def _rename(self, old_name: str, new_name: str) -> str:
        if self.url.startswith(("jdbc:derby:", "jdbc:db2:")):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        if driver_class := self.properties.get("driver"):
            # A JDBC driver supplied with --jars isn't visible to java.sql until Spark registers it.
            spark_jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            spark_jdbc.DriverRegistry.register(driver_class)
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _table_names(self) -> set[str]:
        with self._connect() as connection:
            catalog_and_schema = connection.getCatalog(), connection.getSchema()
            result_set = connection.getMetaData().getTables(
                *catalog_and_schema, "%", None
            )
            return {
                result_set.getString("TABLE_NAME").lower()
                for _ in iter(result_set.next, False)
            }

    def _execute(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    for sql in statements:
                        statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, since standard SQL can't represent them."""
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns(
        {name: F.when(F.abs(name) < math.inf, df[name]) for name in double_columns}
    )


def _infer_varchar_widths(df: DataFrame) -> dict[str, int]:
    """Infer VARCHAR widths for eligible string columns; the others keep the default text type.

    Some databases can't index or group by the default type. However, Spark binds nulls as that
    type, which Derby rejects for a VARCHAR, so columns containing nulls must keep it.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_columns:
        return {}
    length_exprs = (
        F.max(F.coalesce(F.octet_length(name), F.lit(_WIDEST_TEXT + 1)))
        for name in string_columns
    )
    widths = (
        max(max_length or 0, _NARROWEST_TEXT)
        for max_length in df.agg(*length_exprs).first()
    )
    return {
        name: width
        for name, width in zip(string_columns, widths)
        if width <= _WIDEST_TEXT
    }
