"""Expose stored files to SQL as session views or as ``database.name`` tables in the catalog."""

import weakref

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from paysieve.functions.columns import sql_literal

_tracked_tables: weakref.WeakKeyDictionary[SparkSession, dict[str, str]] = (
    weakref.WeakKeyDictionary()
)


def get_tracked_tables(spark: SparkSession) -> dict[str, str]:
    """Return the session's mapping of views to the paths of the stored tables they track."""
    return _tracked_tables.setdefault(spark, {})


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database in the catalog if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_literal(location)}")


def get_catalog_location(spark: SparkSession, name: str) -> str | None:
    """Return the location of a catalog table, or ``None`` if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    return details.get("Location")


def register_external_table(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Register an external Parquet table at ``location``. Data files and non-external tables are never modified."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        if spark.table(name).schema == schema.toNullable():
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(location)}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet LOCATION {sql_literal(location)}"
    )
