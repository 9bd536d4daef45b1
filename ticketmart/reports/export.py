"""Write the standard reports as ``<name>.csv`` files and read them back."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from ticketmart.marts.models import Models
from ticketmart.reports import summaries
from ticketmart.session import run_concurrently
from ticketmart.sources.members import QUOTED_RECORD_PATTERN
from ticketmart.storage import files
from ticketmart.storage.scratch import temporary_folder

logger = logging.getLogger(__name__)

# Schema of each exported CSV file.
REPORT_SCHEMAS = {
    "kpi_summary": (
        "total_tickets bigint, total_revenue_cad decimal(20,2), avg_fine_cad double, "
        "unique_violation_types bigint"
    ),
    "annual_trend": "year int, tickets bigint, revenue_cad decimal(20,2)",
    "monthly_trend": (
        "year int, month int, year_month string, ticket_count bigint, "
        "total_fines_cad decimal(20,2), avg_fine_cad double, morning_ticket_count bigint, "
        "afternoon_ticket_count bigint, evening_ticket_count bigint, night_ticket_count bigint, "
        "weekend_ticket_count bigint"
    ),
    "monthly_seasonality": "month int, avg_monthly_tickets double, total_tickets bigint",
    "time_of_day_split": "bucket string, tickets bigint",
    "violations": (
        "infraction_description string, standard_fine_amount decimal(10,2), total_tickets bigint, "
        "first_seen_date date, last_seen_date date"
    ),
    "fine_distribution": "set_fine_amount decimal(10,2), ticket_count bigint",
    "hour_day_heatmap": (
        "day_of_week_num int, day_of_week_name string, infraction_hour int, tickets bigint"
    ),
    "day_of_week": "day_of_week_num int, day_of_week_name string, tickets bigint, avg_fine double",
    "top_streets": "street_address string, ticket_count bigint",
}


def export_reports(models: Models, folder: str) -> None:
    """Build the ten reports from ``models`` and write them to ``folder``, overwriting previous exports."""
    fact_df = models["fact_tickets"]
    monthly_df = models["rpt_tickets_monthly"]
    codes_df = models["dim_infraction_codes"]
    reports = {
        "kpi_summary": summaries.kpi_summary(monthly_df, codes_df),
        "annual_trend": summaries.annual_trend(monthly_df),
        "monthly_trend": summaries.monthly_trend(monthly_df),
        "monthly_seasonality": summaries.monthly_seasonality(monthly_df),
        "time_of_day_split": summaries.time_of_day_split(monthly_df),
        "violations": summaries.violations(codes_df),
        "fine_distribution": summaries.fine_distribution(fact_df),
        "hour_day_heatmap": summaries.hour_day_heatmap(fact_df),
        "day_of_week": summaries.day_of_week(fact_df),
        "top_streets": summaries.top_streets(models["rpt_top_streets"]),
    }
    export_tasks = [
        partial(export_csv, report, f"{folder}/{name}.csv")
        for name, report in reports.items()
    ]
    run_concurrently(fact_df.sparkSession, *export_tasks)
    logger.info("Exported %d reports to %s", len(reports), folder)


def export_csv(report: DataFrame, path: str) -> None:
    """Write a report as a single UTF-8 CSV file with a header and minimal quoting, preserving row order."""
    record = concat_ws(
        ",", *[coalesce(_format_csv_field(field), lit("")) for field in report.schema]
    )
    write_text_file(report.select(record), path, header=",".join(report.columns) + "\n")


def write_text_file(lines_df: DataFrame, path: str, header: str = "") -> None:
    """Write a string column to a single file, leaving ``path`` untouched until all part files are written."""
    spark = lines_df.sparkSession
    with temporary_folder(spark) as folder:
        lines_df.write.mode("append").text(folder)
        part_files = [
            name for name in files.list_names(spark, folder) if name.startswith("part-")
        ]
        files.concatenate_files(
            spark, header.encode(), [f"{folder}/{name}" for name in part_files], path
        )


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported report with its schema, failing on a missing file, missing column or malformed value."""
    return spark.read.csv(
        f"{folder}/{name}.csv",
        schema=REPORT_SCHEMAS[name],
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        multiLine=True,
        lineSep="\n",
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw text of every exported record; ``record_no`` 0 is the header."""

    def read_report_text(name: str) -> DataFrame:
        return spark.read.text(f"{folder}/{name}.csv", wholetext=True).withColumn(
            "report", lit(name)
        )

    records = posexplode(regexp_extract_all("value", lit(QUOTED_RECORD_PATTERN), 0))
    contents_df = reduce(DataFrame.unionByName, map(read_report_text, REPORT_SCHEMAS))
    return contents_df.select("report", records.alias("record_no", "record"))


def _format_csv_field(field: StructField) -> Column:
    """Format a field as CSV text. Spark's CSV writer would use scientific notation for large doubles."""
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike('[,"\r\n]'), quoted).otherwise(value)
    if isinstance(field.dataType, DoubleType):
        return call_function("format_number", value, lit("0.0###############"))
    return value.cast("string")
