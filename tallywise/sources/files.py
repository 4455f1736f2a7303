"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def list_file_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a directory, a file's own name, or an empty list if the path does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace `old_suffix` with `new_suffix` on Spark's output files in `directory`, to match their format."""
    fs, _ = _resolve_hadoop_path(spark, directory)
    for name in list_file_names(spark, directory):
        if name.endswith(old_suffix):
            source, target = (
                _resolve_hadoop_path(
                    spark, f"{directory}/{name.removesuffix(old_suffix)}{suffix}"
                )[1]
                for suffix in (old_suffix, new_suffix)
            )
            if not fs.rename(source, target):
                raise OSError(f"{directory}/{name} could not be renamed.")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
