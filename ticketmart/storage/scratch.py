"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results kept there outlive any executor, unlike cached blocks and local disks.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticketmart.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for tables that the caller will read later."""
    return f"{get_shared_folder(spark)}/ticketmart-{label}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a subfolder of the shared folder that is deleted when the ``with`` block exits."""
    return files.own_folder(spark, get_shared_folder(spark))


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for a DataFrame that is only needed inside the ``with`` block."""
    with temporary_folder(frame.sparkSession) as folder:
        yield _saved(frame, folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is kept until the application exits.

    This truncates lineage as ``checkpoint`` would. In addition, later reads benefit from column
    pruning, and Spark uses the table's actual size when it decides whether to broadcast.
    """
    spark = frame.sparkSession
    return _saved(frame, files.create_app_temp_folder(spark, get_shared_folder(spark)))


def _saved(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder, "append")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
