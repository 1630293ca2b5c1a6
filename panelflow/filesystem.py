"""File and directory operations using the Hadoop FileSystem that Spark resolves for each path."""

from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's default scheme, host and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, because one Py4J call per entry is slow for large directories.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\n")
    return sorted(path.rsplit("/", 1)[1] for path in listing.splitlines())


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob, or 0 if there are none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system; fail if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def delete_scratch_dir(spark: SparkSession, scratch_folder: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def delete_scratch_dir_on_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_folder)
    fs.deleteOnExit(hadoop_path)
