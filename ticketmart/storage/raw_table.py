"""The raw ticket table: typed source rows, partitioned by year and sorted by date."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ticketmart.functions.calendar import date_literal
from ticketmart.operators.packing import move_varying_columns_last
from ticketmart.schemas import RAW_SCHEMA, TICKET_COLUMNS
from ticketmart.storage.names import refresh_name
from ticketmart.storage.tables import Table

PARTITION_COLUMN = "partition_year"


@dataclass(frozen=True)
class YearReplacement:
    """The net effect of applying yearly batches to a raw table in ascending order.

    A batch deletes the existing rows for its year and then appends all its rows, regardless of
    date. Batches interact in only one way: a row dated in a later year is deleted when that
    year's batch is applied. They can therefore all be applied in a single pass.
    """

    incoming: DataFrame
    replaced_years: frozenset[int]
    incoming_years: frozenset[int]

    @classmethod
    def of(cls, batches: DataFrame) -> "YearReplacement":
        """Compute the replacement from cleaned rows tagged with their batch's ``source_year``."""
        year_pairs = (
            batches.select("source_year", F.year("date_of_infraction"))
            .distinct()
            .collect()
        )
        replaced_years = frozenset(source_year for source_year, _ in year_pairs)
        return cls(
            incoming=drop_superseded_rows(batches, replaced_years),
            replaced_years=replaced_years,
            incoming_years=frozenset(
                year
                for source_year, year in year_pairs
                if year <= source_year or year not in replaced_years
            ),
        )

    @property
    def touched_years(self) -> list[int]:
        """The years in which rows are deleted or inserted."""
        return sorted(self.replaced_years | self.incoming_years)

    def preview(self, raw_df: DataFrame) -> DataFrame:
        """Return the ticket columns of ``raw_df`` with the replacement applied, without writing anything."""
        retained_df = raw_df.filter(
            ~F.year("date_of_infraction").isin(sorted(self.replaced_years))
        )
        return retained_df.select(*TICKET_COLUMNS).unionByName(self.incoming)


class RawTable:
    """Reads and loads the raw table. All rows of one load share the same ``loaded_at``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_columns: str = "",
        name: str | None = None,
    ):
        """``extra_columns`` declares provenance to store with each row, as in ``file_name string``.

        If the session knows the table by a ``name``, every load shows under that at once.
        """
        schema = ", ".join(
            filter(None, [RAW_SCHEMA, extra_columns, f"{PARTITION_COLUMN} int"])
        )
        self.table = Table(
            spark, path, schema, (PARTITION_COLUMN,), ("date_of_infraction",)
        )
        self.name = name

    def with_columns(self, extra_columns: str) -> "RawTable":
        """Return the same table with provenance columns, which are null in rows stored without them."""
        return RawTable(self.table.spark, self.table.path, extra_columns, self.name)

    def read(self) -> DataFrame:
        """Read the stored rows, including ``partition_year``."""
        return self.table.read()

    def years(self) -> list[int]:
        """Return the years that contain rows, in ascending order."""
        return sorted(
            row[PARTITION_COLUMN]
            for row in self.read().select(PARTITION_COLUMN).distinct().collect()
        )

    def import_rows(self, raw_df: DataFrame) -> None:
        """Append rows from another raw table, preserving their ``loaded_at``."""
        # A rebalance would send all of one input task's rows for a year to a single task to sort.
        repartitioned = move_varying_columns_last(raw_df).repartitionByRange(
            "date_of_infraction", "tag_number_masked"
        )
        self.table.append(
            repartitioned.withColumn(PARTITION_COLUMN, F.year("date_of_infraction")),
            rebalance=False,
        )
        self.refresh_name()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.table.exists():
            self.table.append(self.read().limit(0))

    def append(self, df: DataFrame, loaded_at: datetime | None = None) -> datetime:
        """Append cleaned rows, partitioned by infraction year, and return their ``loaded_at``."""
        loaded_at = loaded_at or datetime.now(UTC)
        self.table.append(with_load_metadata(df, loaded_at))
        self.refresh_name()
        return loaded_at

    def replace_years(
        self, batches: DataFrame, loaded_at: datetime | None = None
    ) -> datetime:
        """Apply yearly batches as described in :class:`YearReplacement`, and return their ``loaded_at``."""
        loaded_at = loaded_at or datetime.now(UTC)
        years = [year for (year,) in batches.select("source_year").distinct().collect()]
        with self.table.staging_folder() as folder:
            self.stage(batches, years, loaded_at, folder)
            self.publish(folder, years)
        return loaded_at

    def stage(
        self,
        batches: DataFrame,
        years: Collection[int],
        loaded_at: datetime,
        folder: str,
    ) -> None:
        """Write the rows that these years' batches will add to a staging folder, without changing the table."""
        self.table.stage(
            with_load_metadata(drop_superseded_rows(batches, years), loaded_at), folder
        )

    def publish(self, folder: str, years: Collection[int] = ()) -> None:
        """Publish staged rows, replacing the existing rows for ``years``. Idempotent."""
        self.table.publish(folder, years)
        self.refresh_name()

    def refresh_name(self) -> None:
        """Refresh the catalog entry so that views over the table see the latest writes."""
        if self.name:
            refresh_name(self.table, self.name)


def drop_superseded_rows(batches: DataFrame, years: Collection[int]) -> DataFrame:
    """Drop the rows that a later batch in ``years`` would delete, and return the ticket columns."""
    year = F.year("date_of_infraction")
    is_superseded = (year > col("source_year")) & year.isin(sorted(years))
    return batches.filter(~is_superseded).select(*TICKET_COLUMNS)


def with_load_metadata(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the ``loaded_at`` and ``partition_year`` columns to cleaned rows."""
    return df.withColumns(
        {"loaded_at": lit(loaded_at), PARTITION_COLUMN: F.year("date_of_infraction")}
    )


def filter_from_date(raw_df: DataFrame, start_date: date) -> DataFrame:
    """Return the raw rows dated on or after ``start_date``, pruning partitions where possible."""
    if PARTITION_COLUMN in raw_df.columns:
        raw_df = raw_df.filter(col(PARTITION_COLUMN) >= start_date.year)
    return raw_df.filter(col("date_of_infraction") >= date_literal(start_date))


def filter_by_years(raw_df: DataFrame, years: list[int]) -> DataFrame:
    """Return the raw rows for the given years, pruning partitions where possible."""
    year = (
        col(PARTITION_COLUMN)
        if PARTITION_COLUMN in raw_df.columns
        else F.year("date_of_infraction")
    )
    return raw_df.filter(year.isin(years))
