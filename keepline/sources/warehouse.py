"""Reporting warehouse, backed by either a JDBC database or Parquet tables in the data lake."""

import logging
import os
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from keepline.functions.numbers import finite_or_null
from keepline.runtime import runs_in_one_process, get_setting
from keepline.schemas import columns_of_type
from keepline.sources import files
from keepline.sources.tables import overwrite_table, require_row_count

logger = logging.getLogger(__name__)

FACT_TABLE = "fact_customers"
PREDICTION_TABLE = "held_out_predictions"
LATEST_PREDICTION_TABLE = "latest_predictions"
DASHBOARD_TABLE = "dashboard_figures"
GOLD_TABLE = "gold_customers"

_PASSWORD_VARIABLE = "KEEPLINE_WAREHOUSE_PASSWORD"
_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "10000"
_MAX_KEY_LENGTH = 8000
# SQLSTATE codes that Derby and PostgreSQL return for a duplicate index name.
_ALREADY_EXISTS_SQLSTATES = ("X0Y32", "42P07")


class NoDatabaseError(ValueError):
    """Raised when no database is configured and executors can't access an embedded one."""


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, since SQL has no portable representation for them."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name in columns_of_type(df.schema, DoubleType)
        }
    )


def _unqualified_name(table: str) -> str:
    return table.rpartition(".")[2]


def _create_index_sql(table: str, column: str) -> str:
    return f'CREATE INDEX {_unqualified_name(table)}_{column} ON {table} ("{column}")'


@dataclass(frozen=True)
class JdbcWarehouse:
    """Warehouse backed by a relational database, accessed by at most ``connections`` concurrent tasks."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace(self, table: str, df: DataFrame, key: str | None = None) -> int:
        """Atomically replace the table's contents with ``df`` and return the row count.

        Rows are loaded into a staging table, where the count is validated. A single transaction then swaps
        the contents, preserving the table's column types, indexes and grants. A new table is indexed on
        the string column ``key``.
        """
        target_table = self._name(table)
        staging_table = f"{target_table}_staging"
        n_rows = self._stage(staging_table, df, key)
        if self._exists(target_table):
            columns = ", ".join(f'"{name}"' for name in df.columns)
            insert_sql = f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {staging_table}"
            self._transact(
                f"DELETE FROM {target_table}", insert_sql, f"DROP TABLE {staging_table}"
            )
        else:
            rename_sql = (
                "RENAME TABLE {} TO {}"
                if self.url.startswith("jdbc:derby")
                else "ALTER TABLE {} RENAME TO {}"
            )
            self._transact(
                rename_sql.format(staging_table, _unqualified_name(target_table)),
                *([_create_index_sql(target_table, key)] if key else []),
            )
        return n_rows

    def index(self, table: str, column: str) -> None:
        """Create an index on ``column`` if it doesn't exist, so range queries avoid full table scans."""
        try:
            self._transact(_create_index_sql(self._name(table), column))
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _ALREADY_EXISTS_SQLSTATES:
                raise

    def read(
        self,
        table: str,
        partition_column: str | None = None,
        boundaries: tuple[float, ...] = (),
    ) -> DataFrame:
        """Read the table, range-partitioned on the numeric ``partition_column`` at the given ``boundaries``."""
        predicates = None
        if boundaries:
            column = f'"{partition_column}"'
            sorted_bounds = sorted(set(boundaries))
            predicates = [
                f"{column} < {sorted_bounds[0]:.17e} OR {column} IS NULL",
                *(
                    f"{column} >= {low:.17e} AND {column} < {high:.17e}"
                    for low, high in pairwise(sorted_bounds)
                ),
                f"{column} >= {sorted_bounds[-1]:.17e}",
            ]
        reader = self.spark.read.option("fetchsize", _JDBC_BATCH_SIZE)
        return reader.jdbc(
            self.url,
            self._name(table),
            predicates=predicates,
            properties=self.properties,
        )

    def _stage(self, staging_table: str, df: DataFrame, key: str | None) -> int:
        """Overwrite ``staging_table`` with ``df`` and return the validated row count.

        JDBC commits per task, so a task that fails after committing but before reporting success is
        retried and writes duplicates. The row count check detects this and retries the entire load.
        """
        expected_count = df.count()
        writer = _nullify_non_finite(df).write.options(
            batchsize=_JDBC_BATCH_SIZE, numPartitions=self.connections
        )
        if key:
            # Some databases can't index unbounded text columns.
            writer = writer.option(
                "createTableColumnTypes", f"{key} VARCHAR({_MAX_KEY_LENGTH})"
            )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.jdbc(self.url, staging_table, "overwrite", self.properties)
            loaded_count = self._count(staging_table)
            if loaded_count == expected_count:
                break
            logger.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                loaded_count,
                expected_count,
            )
        require_row_count(
            f"warehouse table {staging_table}", loaded_count, expected_count
        )
        return loaded_count

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _exists(self, name: str) -> bool:
        try:
            self._transact(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _count(self, name: str) -> int:
        count_query = f"(SELECT COUNT(*) AS n_rows FROM {name}) counted"
        return int(
            self.spark.read.jdbc(
                self.url, count_query, properties=self.properties
            ).first()[0]
        )

    def _name(self, table: str) -> str:
        return get_setting(self.spark, f"warehouse.table.{table}", table)


@dataclass(frozen=True)
class LakeWarehouse:
    """Warehouse backed by Parquet directories, for clusters without a database."""

    spark: SparkSession
    folder: str
    connections: int = 1

    def replace(self, table: str, df: DataFrame) -> int:
        loaded_count = overwrite_table(
            _nullify_non_finite(df), f"{self.folder}/{table}"
        ).count()
        require_row_count(f"warehouse table {table}", loaded_count, df.count())
        return loaded_count

    def index(self, table: str, column: str) -> None:
        """No-op: Parquet tables don't need an index."""

    def read(
        self,
        table: str,
        partition_column: str | None = None,
        boundaries: tuple[float, ...] = (),
    ) -> DataFrame:
        """Read the table. The partitioning arguments are ignored because Parquet files are already splittable."""
        return self.spark.read.parquet(f"{self.folder}/{table}")


Warehouse = JdbcWarehouse | LakeWarehouse


def read_partitioned(
    warehouse: Warehouse, table: str, source_df: DataFrame, partition_column: str
) -> DataFrame:
    """Read a table in parallel, with one evenly sized range partition per connection.

    Boundaries are quantiles of the numeric ``partition_column`` in ``source_df``, the rows loaded into the table.
    """
    warehouse.index(table, partition_column)
    probabilities = [
        index / warehouse.connections for index in range(1, warehouse.connections)
    ]
    return warehouse.read(
        table,
        partition_column,
        tuple(source_df.approxQuantile(partition_column, probabilities, 0.01)),
    )


def open_warehouse(
    spark: SparkSession, folder: str, lake_will_do: bool = False
) -> Warehouse:
    """The database, or Parquet tables in ``folder`` if ``spark.keepline.warehouse.format`` is ``parquet``.

    With ``lake_will_do``, a cluster that names neither a database nor a format gets the Parquet tables too.
    """
    configured_format = get_setting(spark, "warehouse.format")
    if configured_format == "parquet":
        return LakeWarehouse(spark, folder)
    try:
        return open_database(spark, folder)
    except NoDatabaseError:
        if configured_format or not lake_will_do:
            raise
    logger.warning(
        "spark.keepline.warehouse.url is not set; the warehouse tables are Parquet folders in %s",
        folder,
    )
    return LakeWarehouse(spark, folder)


def open_database(spark: SparkSession, folder: str) -> JdbcWarehouse:
    """Open the database configured by the ``spark.keepline.warehouse.*`` settings.

    Without a URL, a local session falls back to an embedded Derby database in ``folder``. Executors in
    other processes can't access it, so a missing URL is an error on a cluster.
    """
    if url := get_setting(spark, "warehouse.url"):
        properties = {
            "user": get_setting(spark, "warehouse.user"),
            "password": get_setting(
                spark, "warehouse.password", os.environ.get(_PASSWORD_VARIABLE)
            ),
            "driver": get_setting(spark, "warehouse.jdbcClass"),
        }
        connections = int(
            get_setting(spark, "warehouse.connections") or JdbcWarehouse.connections
        )
        return JdbcWarehouse(
            spark,
            url,
            {name: value for name, value in properties.items() if value},
            connections,
        )
    folder = files.qualify_path(spark, folder)
    if runs_in_one_process(spark) and folder.startswith("file:"):
        return JdbcWarehouse(
            spark, f"jdbc:derby:{folder.removeprefix('file:')}/embedded;create=true"
        )
    raise NoDatabaseError(
        "Set spark.keepline.warehouse.url to a database that all executors reach. Jobs that can do "
        "without one write Parquet tables if spark.keepline.warehouse.format is parquet."
    )
