"""Queries over the catalogue, downloaded files and pending ticket batches."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ticketmart.sources import archives, catalog, cleaning, tolerant_csv
from ticketmart.sources.inputs import read_input, read_raw

logger = logging.getLogger(__name__)


def resource_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources listed in the saved catalogue responses, with their years."""
    return catalog.build_resource_catalog(
        read_input(spark, data_dir, "catalog_responses")
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected catalogue responses with their rejection reasons."""
    return catalog.get_rejected_responses(
        read_input(spark, data_dir, "catalog_responses")
    )


def catalog_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available years and whether all their files have been downloaded."""
    return catalog.catalog_years(
        resource_catalog(spark, data_dir), _read_source_files(spark, data_dir)
    )


def download_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs not yet downloaded and downloaded files not mapped to any year."""
    return catalog.find_download_gaps(
        resource_catalog(spark, data_dir), _read_source_files(spark, data_dir)
    )


def years_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years that each load request would process."""
    return catalog.resolve_years_to_load(
        read_input(spark, data_dir, "load_requests"),
        catalog.get_available_years(resource_catalog(spark, data_dir)),
        first_run=read_raw(spark, data_dir).isEmpty(),
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each downloaded file's tabular members, or an error status if it yields none."""
    return archives.archive_members(_read_source_files(spark, data_dir))


def decode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding, length and checksum of each member's text."""
    return archives.decode_files(_read_source_files(spark, data_dir))


def csv_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the kept, padded and skipped records in each member."""
    return tolerant_csv.parse_audit(_read_parsed_lines(spark, data_dir))


def read_ticket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticket rows from all downloaded files as strings."""
    return tolerant_csv.filter_ticket_rows(_read_parsed_lines(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct header layouts found in the downloaded files."""
    return tolerant_csv.header_drift(_read_parsed_lines(spark, data_dir))


def prepare_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pending batches to typed rows, logging how many are dropped for an invalid date."""
    batches = read_input(spark, data_dir, "ticket_batches")
    if invalid_count := cleaning.count_invalid_dates(batches):
        logger.warning("Dropping %d rows without a valid date", invalid_count)
    return cleaning.prepare_raw(batches)


def _read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_files")


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tolerant_csv.parse_lines(_read_source_files(spark, data_dir))
