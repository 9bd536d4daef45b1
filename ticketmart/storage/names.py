"""Table and view registration in the session catalog. No server or metastore is needed."""

from pyspark.sql import SparkSession

from ticketmart.storage.tables import Table


def register_table(table: Table, name: str) -> None:
    """Register an external table as ``schema.table``, replacing any view or external table of that name."""
    spark = table.spark
    _prepare_catalog_name(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    location = table.path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({table.schema}) USING parquet {partition_clause} LOCATION '{location}'"
    )
    refresh_name(table, name)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Register a query as ``schema.view``, replacing any view or external table of that name."""
    _prepare_catalog_name(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {query}")


def refresh_name(table: Table, name: str) -> None:
    """Refresh a table's file and partition metadata in the catalog, if it is registered."""
    catalog = table.spark.catalog
    if catalog.tableExists(name):
        if table.partition_by:
            catalog.recoverPartitions(name)
        catalog.refreshTable(name)


def _prepare_catalog_name(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise FileExistsError(
                f"{name} is a managed table, and taking its name would delete its rows"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
