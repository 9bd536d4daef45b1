"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_data_files(
    spark: SparkSession, folder: str, depth: int
) -> dict[str, list[str]]:
    """Map each partition folder ``depth`` levels down to its Parquet file names, smallest file first."""
    file_system, pattern = _resolve_hadoop_path(
        spark, "/".join([folder, *["*=*"] * depth, "*.parquet"])
    )
    files_by_partition = {}
    for _, path in sorted(
        (status.getLen(), status.getPath().toString())
        for status in file_system.globStatus(pattern)
    ):
        *partition_dirs, name = path.split("/")[-depth - 1 :]
        files_by_partition.setdefault("/".join(partition_dirs), []).append(name)
    return files_by_partition


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system, creating the target's parent if needed."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Cannot move {source} to {target}")


def concatenate_files(
    spark: SparkSession, prefix: bytes, sources: Iterable[str], target: str
) -> None:
    """Stream a prefix and the source files into one target file, overwriting it if it exists.

    The output is written to a hidden temporary file and then renamed, so readers never see a partial file.
    """
    file_system, target_path = _resolve_hadoop_path(spark, target)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{target_path.getParent()}/.{target_path.getName()}.{uuid.uuid4().hex}"
    )
    try:
        with closing(file_system.create(temp_path)) as output_stream:
            output_stream.write(prefix)
            for source in sources:
                source_file_system, source_path = _resolve_hadoop_path(spark, source)
                with closing(source_file_system.open(source_path)) as input_stream:
                    input_stream.transferTo(output_stream)
        if not file_system.rename(temp_path, target_path):
            _rename_with_overwrite(spark, file_system, temp_path, target_path)
    finally:
        file_system.delete(temp_path, False)


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return a scan's input file URIs in a ``path`` column, without passing them through Python."""
    spark = df.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


@contextmanager
def own_folder(
    spark: SparkSession, parent: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a uniquely named temporary folder in ``parent`` and delete it when the block exits."""
    path, file_system, hadoop_path = _make_folder(spark, parent)
    succeeded = False
    try:
        yield path
        succeeded = True
    finally:
        if succeeded or not keep_on_error:
            file_system.delete(hadoop_path, True)


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path, file_system, hadoop_path = _make_folder(spark, parent)
    file_system.deleteOnExit(hadoop_path)
    return path


def _make_folder(spark: SparkSession, parent: str):
    path = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path, file_system, hadoop_path


def _rename_with_overwrite(spark: SparkSession, file_system, source, target) -> None:
    """Rename over an existing file on file systems such as HDFS, whose plain rename does not overwrite."""
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_class.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(source, target, options)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
