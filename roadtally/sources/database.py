"""JDBC reader and writer for the fact table.

Tasks write to a staging table in parallel, then a single transaction inserts the staged rows into the
target table. A retried task only duplicates rows in the staging table, and the insert deduplicates them.
"""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtally.cluster import is_local_mode

# String columns hold 50 characters, which is up to 100 in a database that counts UTF-16 code units.
_COLUMN_TYPES = {
    "id": "BIGINT",
    "vehicle_type": "VARCHAR(100)",
    "direction": "VARCHAR(100)",
    "speed": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
    "camera_id": "BIGINT",
}
# Cast the date and time separately, because Derby shifts a full timestamp that falls in a DST gap.
_TIMESTAMP_AS_TEXT_SQL = " || ' ' || ".join(
    f'CAST(CAST("timestamp" AS {part}) AS VARCHAR(16))' for part in ("DATE", "TIME")
)

_TABLE_NOT_FOUND_SQLSTATES = (
    "42P01",
    "42X05",
    "42Y07",
    "42S02",
)  # SQLSTATE codes for PostgreSQL, Derby (two) and ODBC.
_READ_OPTIONS = {
    "fetchsize": "10000",
    "customSchema": "vehicle_type string, direction string",
}
_WRITE_OPTIONS = {
    "batchsize": "5000",
    "createTableColumnTypes": "timestamp VARCHAR(32)",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks connect concurrently."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    table: str = "tracking_data"
    connections: int = 8

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Database | None":
        """Read ``ROADTALLY_JDBC_URL`` or the ``POSTGRES_*`` variables. Return None if no database is configured."""
        url = environment.get("ROADTALLY_JDBC_URL")
        if not url and "POSTGRES_HOST" in environment:
            server = f"{environment['POSTGRES_HOST']}:{environment.get('POSTGRES_PORT', 5432)}"
            url = f"jdbc:postgresql://{server}/{environment.get('POSTGRES_DB', 'postgres')}"
        return (
            cls(
                url,
                environment.get("POSTGRES_USER"),
                environment.get("POSTGRES_PASSWORD"),
            )
            if url
            else None
        )

    @property
    def credentials(self) -> dict[str, str]:
        return {
            key: value
            for key, value in (("user", self.user), ("password", self.password))
            if value
        }


def append_records(records: DataFrame, database: Database) -> None:
    """Atomically insert the records whose keys are not already in the table."""
    is_new_table = _create_table_if_not_exists(records.sparkSession, database)
    columns = _get_common_columns(records.sparkSession, database)
    with _staging_table(records.select(columns), database) as staging_table:
        insert_sql = _insert_statement(database, staging_table, columns)
        not_exists_sql = f"NOT EXISTS (SELECT 1 FROM {database.table} t WHERE {_key_match_condition(database)})"
        _execute_transaction(
            records.sparkSession,
            database,
            insert_sql if is_new_table else f"{insert_sql} WHERE {not_exists_sql}",
        )


def apply_changes(changes: DataFrame, database: Database) -> None:
    """Delete the records flagged ``deleted`` and upsert the rest in a single transaction."""
    _create_table_if_not_exists(changes.sparkSession, database)
    columns = _get_common_columns(changes.sparkSession, database)
    with _staging_table(
        changes.selectExpr(*columns, "int(deleted) AS deleted"), database
    ) as staging_table:
        _execute_transaction(
            changes.sparkSession,
            database,
            f"DELETE FROM {database.table} t WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {_key_match_condition(database)})",
            f'{_insert_statement(database, staging_table, columns)} WHERE s."deleted" = 0',
        )


def read_records(spark: SparkSession, database: Database) -> DataFrame:
    """Read the table in parallel, partitioned by ``id`` modulo N so that serial and hashed ids both spread evenly.

    A single-site table may have no ``camera_id`` column.
    Filters on the result are pushed down, so string comparisons follow the database's collation.
    """
    columns = _get_common_columns(spark, database)
    column_list = ", ".join(f'"{name}"' for name in columns if name != "timestamp")
    df = spark.read.jdbc(
        database.url,
        f'(SELECT {column_list}, {_TIMESTAMP_AS_TEXT_SQL} AS "timestamp" FROM {database.table}) records',
        predicates=[
            f'ABS(MOD("id", {database.connections})) = {partition}'
            for partition in range(database.connections)
        ],
        properties=database.credentials | _READ_OPTIONS,
    )
    camera_id_sql = "camera_id" if "camera_id" in columns else "NULL"
    return df.selectExpr(
        "bigint(id) AS id",
        "vehicle_type",
        "direction",
        "double(speed) AS speed",
        "CAST(timestamp AS timestamp_ntz) AS timestamp",
        f"bigint({camera_id_sql}) AS camera_id",
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory database using the Derby bundled with Spark. No port is opened."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot see an embedded database; set ROADTALLY_JDBC_URL or POSTGRES_HOST"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    _connect(spark, Database(f"{url};create=true")).close()
    try:
        yield Database(url)
    finally:
        with suppress(
            Py4JJavaError
        ):  # Derby reports a successful drop as an exception.
            _connect(spark, Database(f"{url};drop=true"))


@contextmanager
def _staging_table(rows: DataFrame, database: Database) -> Iterator[str]:
    """Write ``rows`` to a new staging table, yield its name and drop it on exit."""
    staging_table = f"{database.table}_{uuid.uuid4().hex[:12]}"
    # Stage timestamps as strings, because JDBC would interpret them in each JVM's time zone.
    staged_df = rows.withColumn("timestamp", col("timestamp").cast("string"))
    try:
        writer = staged_df.write.option("numPartitions", database.connections)
        writer.jdbc(
            database.url,
            staging_table,
            properties=database.credentials | _WRITE_OPTIONS,
        )
        yield staging_table
    finally:
        if _table_exists(rows.sparkSession, database, staging_table):
            _execute_transaction(
                rows.sparkSession, database, f"DROP TABLE {staging_table}"
            )


def _insert_statement(
    database: Database, staging_table: str, columns: list[str]
) -> str:
    # Casting to the target column's width would silently truncate long strings instead of failing.
    casts = {
        name: f'CAST(s."{name}" AS VARCHAR(4000))'
        for name in ("vehicle_type", "direction")
    }
    casts["timestamp"] = _staged_timestamp_sql(database)
    column_list = ", ".join(f'"{name}"' for name in columns)
    select_list = ", ".join(casts.get(name, f's."{name}"') for name in columns)
    return f"INSERT INTO {database.table} ({column_list}) SELECT DISTINCT {select_list} FROM {staging_table} s"


def _key_match_condition(database: Database) -> str:
    """Return the SQL condition that matches target row ``t`` to staged row ``s`` on the primary key."""
    return f't."id" = s."id" AND t."timestamp" = {_staged_timestamp_sql(database)}'


def _staged_timestamp_sql(database: Database) -> str:
    """Return SQL to parse the staged timestamp. Derby's CAST uses the JVM time zone; its TIMESTAMP function does not."""
    return (
        'TIMESTAMP(s."timestamp")'
        if database.url.startswith("jdbc:derby:")
        else 'CAST(s."timestamp" AS TIMESTAMP)'
    )


def _create_table_if_not_exists(spark: SparkSession, database: Database) -> bool:
    """Create the table if it is missing, and return whether it was created."""
    if _table_exists(spark, database, database.table):
        return False
    column_defs = ", ".join(
        f'"{name}" {sql_type}' for name, sql_type in _COLUMN_TYPES.items()
    )
    _execute_transaction(
        spark,
        database,
        f'CREATE TABLE {database.table} ({column_defs}, PRIMARY KEY ("id", "timestamp"))',
    )
    return True


def _get_common_columns(spark: SparkSession, database: Database) -> list[str]:
    table_columns = spark.read.jdbc(
        database.url, database.table, properties=database.credentials
    ).columns
    return [name for name in _COLUMN_TYPES if name in table_columns]


def _table_exists(spark: SparkSession, database: Database, table: str) -> bool:
    with closing(_connect(spark, database)) as connection:
        try:
            connection.createStatement().executeQuery(
                f"SELECT 1 FROM {table} WHERE 1 = 0"
            ).close()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                raise
            return False
    return True


def _execute_transaction(
    spark: SparkSession, database: Database, *statements: str
) -> None:
    """Run the statements in a single transaction."""
    with closing(_connect(spark, database)) as connection:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise


def _connect(spark: SparkSession, database: Database):
    properties = spark._jvm.java.util.Properties()
    for key, value in database.credentials.items():
        properties.setProperty(key, value)
    return spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
