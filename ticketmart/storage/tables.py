"""A Parquet table with a declared schema, partitioning and sort order."""

import logging
from collections.abc import Callable, Collection, Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ticketmart.operators.packing import move_varying_columns_last
from ticketmart.session import create_local_dataframe
from ticketmart.storage import files

logger = logging.getLogger(__name__)

# Completed writes are detected by their _SUCCESS marker, which some clusters disable by default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Hexadecimal keys make up half of a table's size, and Spark's default codec cannot compress them.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """A Parquet table. Concurrent writers are not supported, and readers may see partial writes."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names in their declared order."""
        return StructType.fromDDL(self.schema).fieldNames()

    def exists(self) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def partition_values(self) -> list[int]:
        """List the first partition column's values from the folder names, in ascending order."""
        prefix = f"{self.partition_by[0]}="
        names = files.list_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table has never been written."""
        if not files.exists(self.spark, self.path):
            return self._no_rows()
        return self._scan(self.path).select(*self.columns)

    def read_partitions(self, partitions: Iterable[tuple]) -> DataFrame:
        """Read partitions by the values of their leading partition columns, without listing other folders."""
        names = (
            "/".join(map("{}={}".format, self.partition_by, values))
            for values in set(partitions)
        )
        folders = [
            folder
            for name in sorted(names)
            if files.exists(self.spark, folder := f"{self.path}/{name}")
        ]
        if not folders:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.columns)

    def read_published(self) -> DataFrame:
        """Like :meth:`read`, but raise ``FileNotFoundError`` instead of treating a missing table as empty."""
        if not self.exists():
            raise FileNotFoundError(
                f"{self.path} has not been built, or its last rebuild was stopped"
            )
        return self.read()

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table with ``df``.

        Disable ``rebalance`` if a shuffle has just distributed the rows evenly. Each task then writes
        one file for every table partition it has rows for.
        """
        self.recover()
        self._writer(df, rebalance).option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite"
        )

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows, creating the table if it does not exist. See :meth:`overwrite` for ``rebalance``."""
        self.recover()
        self._writer(df, rebalance).parquet(self.path, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.recover()
        self._publish(df)

    def staging_folder(self) -> AbstractContextManager[str]:
        """Create a staging folder for :meth:`stage`. It is deleted on exit unless the block raises."""
        return files.own_folder(self.spark, self.staging_area, keep_on_error=True)

    def stage(self, df: DataFrame, folder: str) -> None:
        """Stage rows in the table's layout without changing the table, unless they are already staged."""
        if not files.exists(self.spark, f"{folder}/_SUCCESS"):
            self._writer(df).option("partitionOverwriteMode", "static").parquet(
                folder, "overwrite"
            )

    def publish(self, folder: str, overwrite_values: Collection[int] = ()) -> None:
        """Publish staged rows, replacing the partitions in ``overwrite_values`` and appending to the rest.

        The table must have exactly one partition column. Retrying is safe after a failure at any point:
        replacement data is copied, so it can be copied again, and other files are moved, so they are added once.
        """
        if not files.exists(self.spark, f"{folder}/_SUCCESS"):
            raise FileNotFoundError(f"No complete rows are staged in {folder}")
        self.recover()
        [partition_column] = self.partition_by
        # Mark new partitions so that a retry does not overwrite files already moved into them.
        for value in set(overwrite_values).difference(self.partition_values()):
            files.touch(self.spark, f"{folder}/_NEW_{value}")
        names = files.list_names(self.spark, folder)
        staged_partitions = [
            name for name in names if name.startswith(f"{partition_column}=")
        ]
        overwrite_values = [
            value for value in overwrite_values if f"_NEW_{value}" not in names
        ]
        overwrite_partitions = {
            f"{partition_column}={value}" for value in overwrite_values
        }
        if overwrite_partitions.intersection(staged_partitions):
            self._publish(
                self._scan(folder).filter(col(partition_column).isin(overwrite_values)),
                rebalance=False,
            )
        for partition in overwrite_partitions.difference(staged_partitions):
            self._no_rows().drop(partition_column).write.parquet(
                f"{self.path}/{partition}", "overwrite"
            )
        for partition in set(staged_partitions) - overwrite_partitions:
            existing_files = files.list_names(self.spark, f"{self.path}/{partition}")
            for name in set(
                files.list_names(self.spark, f"{folder}/{partition}")
            ).difference(existing_files):
                files.move(
                    self.spark,
                    f"{folder}/{partition}/{name}",
                    f"{self.path}/{partition}/{name}",
                )
        files.touch(self.spark, f"{self.path}/_SUCCESS")

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[tuple] | None = None,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Apply ``transform`` to the existing rows and overwrite the partitions present in the result.

        If ``partitions`` is given, only those are read. ``arrange`` can repartition the result to control
        the output files. If ``transform`` already does so, neither ``arrange`` nor ``rebalance`` is needed:
        the result is then staged in the table's layout and its files are moved into place.

        Spark swaps partitions one by one, so a job that fails while committing could lose the only
        copy of some rows. The result is therefore staged next to the table first, so that
        :meth:`recover` can publish it again.
        """
        self.recover()
        if not files.exists(self.spark, self.path):
            self._publish(transform(self._no_rows()), rebalance=rebalance)
            return
        with files.own_folder(
            self.spark, self._updates, keep_on_error=True
        ) as update_path:
            existing_df = (
                self.read() if partitions is None else self.read_partitions(partitions)
            )
            df = transform(existing_df).select(*self.columns)
            writer = (
                df.write.options(**_SUCCESS_MARKER_OPTIONS)
                if rebalance or arrange
                else self._writer(df, False)
            )
            writer.parquet(update_path, "append")
            self._publish_saved(update_path, arrange)

    def recover(self) -> None:
        """Finish any update that was interrupted after its rows were staged."""
        for name in files.list_names(self.spark, self._updates):
            update_path = f"{self._updates}/{name}"
            is_staged = files.exists(self.spark, f"{update_path}/_SUCCESS")
            if is_staged and not files.exists(self.spark, f"{update_path}/_PUBLISHED"):
                self._publish_saved(update_path)
                logger.warning(
                    "Finished an interrupted update; %s is no longer needed",
                    update_path,
                )

    @property
    def staging_area(self) -> str:
        """The hidden folder that holds staged data between :meth:`stage` and :meth:`publish`."""
        return f"{self.path}/_staged"

    @property
    def _updates(self) -> str:
        # Kept outside the table folder, which Spark replaces entirely if the table is unpartitioned.
        return f"{self.path}.updates"

    def _no_rows(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], self.schema)

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _publish_saved(
        self, update_path: str, arrange: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        if self.partition_by and (
            data_files := files.list_data_files(
                self.spark, update_path, len(self.partition_by)
            )
        ):
            self._move_in(update_path, data_files)
        elif files.list_data_files(self.spark, update_path, 0):
            df = self.spark.read.parquet(update_path)
            self._with_columns_of(df)._publish(
                arrange(df) if arrange else df, rebalance=not arrange
            )
        files.touch(self.spark, f"{update_path}/_PUBLISHED")

    def _move_in(self, update_path: str, data_files: dict[str, list[str]]) -> None:
        """Have Spark overwrite each partition with a copy of its smallest staged file, then move in the rest."""
        if not files.exists(self.spark, f"{update_path}/_REPLACED"):
            smallest_files = [
                f"{update_path}/{partition}/{names[0]}"
                for partition, names in data_files.items()
            ]
            df = self.spark.read.option("basePath", update_path).parquet(
                *smallest_files
            )
            self._with_columns_of(df)._publish(df, rebalance=False)
            files.touch(self.spark, f"{update_path}/_REPLACED")
        for partition, names in data_files.items():
            for name in names[1:]:
                files.move(
                    self.spark,
                    f"{update_path}/{partition}/{name}",
                    f"{self.path}/{partition}/{name}",
                )

    def _with_columns_of(self, staged_df: DataFrame) -> "Table":
        # The writer that staged the rows may have declared more columns than this instance does.
        return replace(self, schema=staged_df.schema.toDDL())

    def _publish(self, df: DataFrame, rebalance: bool = True) -> None:
        writer = self._writer(df, rebalance).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite")

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        df = df.select(*self.columns)
        if self.partition_by and rebalance:
            # Unlike repartition, rebalance splits a large partition across as many tasks as its
            # size requires, while still writing a small partition as a single file.
            df = (
                move_varying_columns_last(df)
                .hint("rebalance", *self.partition_by)
                .select(*self.columns)
            )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.options(
            **_SUCCESS_MARKER_OPTIONS, compression=COMPRESSION
        ).partitionBy(*self.partition_by)
