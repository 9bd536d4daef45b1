"""Entry points that run each job against a new scratch warehouse and return the stored output."""

from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, month

from ticketmart.functions.measures import money_sum
from ticketmart.marts.queries import PREVIOUS_RUN, filter_loaded_before
from ticketmart.plans.build import build_marts, model_inventory
from ticketmart.plans.load_log import IN_PROGRESS_STATUSES
from ticketmart.plans.publish import LAYERS, get_qualified_model_names
from ticketmart.reports import document, export
from ticketmart.schemas import TICKET_COLUMNS
from ticketmart.session import create_local_dataframe, run_concurrently
from ticketmart.sources.catalog import (
    CatalogError,
    get_available_years,
    build_resource_catalog,
)
from ticketmart.sources.cleaning import prepare_raw
from ticketmart.sources.inputs import read_input, read_raw
from ticketmart.storage.raw_table import PARTITION_COLUMN
from ticketmart.storage.scratch import materialize
from ticketmart.storage.warehouse import Warehouse

RUN_DATE = date(2024, 6, 1)
FIRST_REQUEST = datetime(2024, 6, 1, 4, 30, tzinfo=UTC)
SELECTED_YEARS = "2014,2015,2016,2018,2019,2021,2022,2023"


def replace_raw_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace year partitions in a copy of the raw table with the pending batches and return its rows."""
    raw_table = _create_warehouse_with_raw(spark, data_dir).raw
    loaded_at = raw_table.replace_years(_read_cleaned_batches(spark, data_dir))
    return raw_table.read().select(
        *TICKET_COLUMNS, (col("loaded_at") == lit(loaded_at)).alias("is_new")
    )


def append_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending batches to a copy of the raw table and count existing and new rows per month."""
    warehouse = _create_warehouse_with_raw(spark, data_dir)
    return _count_rows_by_month(
        warehouse, [warehouse.raw.append(_read_cleaned_batches(spark, data_dir))]
    )


def build_marts_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all models with a full refresh and return their row counts."""
    models = build_marts(
        Warehouse.scratch(spark), read_raw(spark, data_dir), full_refresh=True
    )
    return model_inventory(models)


def build_marts_incremental(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Build the models as of ``previous_run``, run an incremental build, and compare row counts."""
    raw_df = read_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    initial_df = model_inventory(
        build_marts(
            warehouse, filter_loaded_before(raw_df, previous_run), full_refresh=True
        )
    )
    before_df = materialize(
        initial_df.select("model", col("row_count").alias("rows_before"))
    )
    after_df = model_inventory(build_marts(warehouse, raw_df))
    return before_df.join(after_df, "model").select(
        "model", "rows_before", col("row_count").alias("rows_after"), "ticket_total"
    )


def query_models_by_name(
    spark: SparkSession,
    data_dir: str,
    previous_run: datetime = PREVIOUS_RUN,
    schema_prefix: str = "scratch",
) -> DataFrame:
    """Query each model by its catalog name after an initial build, another load, and a full refresh."""
    raw_df = read_raw(spark, data_dir)
    warehouse = Warehouse.scratch(spark, schema_prefix)
    names = get_qualified_model_names(warehouse)

    def snapshot_catalog(phase: str) -> DataFrame:
        table_types = {
            model: spark.catalog.getTable(name).tableType
            for model, name in names.items()
        }
        objects = [
            {
                "model": model,
                "layer": LAYERS[model],
                "object_type": "view" if table_type == "VIEW" else "table",
            }
            for model, table_type in table_types.items()
        ]
        counts_df = model_inventory(
            {model: spark.sql(f"SELECT * FROM {name}") for model, name in names.items()}
        )
        metadata_df = create_local_dataframe(
            spark, objects, "model string, layer string, object_type string"
        )
        return materialize(
            metadata_df.join(counts_df, "model").select(lit(phase).alias("phase"), "*")
        )

    warehouse.raw.import_rows(filter_loaded_before(raw_df, previous_run))
    build_marts(warehouse)
    after_build_df = snapshot_catalog("built")
    warehouse.raw.import_rows(raw_df.filter(col("loaded_at") >= lit(previous_run)))
    after_load_df = snapshot_catalog("loaded")
    build_marts(warehouse, full_refresh=True)
    return (
        after_build_df.union(after_load_df)
        .union(snapshot_catalog("rebuilt"))
        .drop("materialization")
    )


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, export the ten reports, and return the exported CSV records."""
    return export.read_records(spark, _export_to_folder(spark, data_dir))


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports, build the dashboard JSON document from them, and return its fields."""
    path = document.write_dashboard_document(spark, _export_to_folder(spark, data_dir))
    return document.read_dashboard_document(spark, path)


def _read_downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "catalog_responses"), read_input(
        spark, data_dir, "source_files"
    )


def _read_cleaned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_raw(read_input(spark, data_dir, "ticket_batches"))


def _create_warehouse_with_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.raw.import_rows(read_raw(spark, data_dir))
    return warehouse


def _export_to_folder(spark: SparkSession, data_dir: str) -> str:
    warehouse = Warehouse.scratch(spark)
    folder = f"{warehouse.root}/exports"
    export.export_reports(build_marts(warehouse, read_raw(spark, data_dir)), folder)
    return folder


def _count_rows_by_month(
    warehouse: Warehouse, new_load_timestamps: list[datetime]
) -> DataFrame:
    is_new = col("loaded_at").isin(new_load_timestamps)
    by_month = warehouse.raw.read().groupBy(
        col(PARTITION_COLUMN).alias("year"), month("date_of_infraction").alias("month")
    )
    return by_month.agg(
        count_if(~is_new).alias("kept_rows"),
        count_if(is_new).alias("new_rows"),
        money_sum("set_fine_amount").alias("total_fines_cad"),
    )
