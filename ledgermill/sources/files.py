"""File system utilities built on the Hadoop FileSystem API, for any storage that Spark can access."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

SUCCESS_MARKER = "_SUCCESS"
_HIDDEN_PREFIXES = ("_", ".")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports input files."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents, and return its fully qualified path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob pattern, or 0 if there are none."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to this directory completed, based on its success marker."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def paths_overlap(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    fs_path_pairs = (get_fs_and_path(spark, path) for path in (first_path, second_path))
    shorter, longer = sorted(
        (f"{fs.makeQualified(hadoop_path)}/" for fs, hadoop_path in fs_path_pairs),
        key=len,
    )
    return longer.startswith(shorter)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_visible_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, excluding those that Spark treats as hidden."""
    names = (path.rpartition("/")[2] for path in glob_paths(spark, f"{directory}/*"))
    return [name for name in names if not name.startswith(_HIDDEN_PREFIXES)]


def list_skipped_files(spark: SparkSession, path: str) -> pa.Table:
    """List the hidden entries and empty files that Spark skips under a path, as relative ``name`` and ``is_hidden``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    skipped, dir_queue = [], [("", hadoop_path)]
    for prefix, directory in dir_queue:
        for status in fs.listStatus(directory):
            name = status.getPath().getName()
            if status.isDirectory() and not name.startswith(_HIDDEN_PREFIXES):
                dir_queue.append((f"{prefix}{name}/", status.getPath()))
            elif name != SUCCESS_MARKER and (
                name.startswith(_HIDDEN_PREFIXES) or not status.getLen()
            ):
                skipped.append(
                    {
                        "name": prefix + name,
                        "is_hidden": name.startswith(_HIDDEN_PREFIXES),
                    }
                )
    return pa.Table.from_pylist(
        skipped, pa.schema({"name": pa.string(), "is_hidden": pa.bool_()})
    )


def relative_name(spark: SparkSession, path: str, file_uri: Column) -> Column:
    """Return a file's path relative to the scanned directory, or its name if ``path`` is a single file."""
    depth = len(
        [part for part in qualify_path(spark, path).split("/") if part]
    ) - is_file(spark, path)
    relative_uri = regexp_replace(file_uri, f"^(?:[^/]++/++){{{depth}}}", "")
    return url_decode(replace(relative_uri, lit("+"), lit("%2B")))


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet table rather than text, based on the magic bytes of its first data file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    root = fs.makeQualified(hadoop_path).toString()
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        status = file_iterator.next()
        relative_path = status.getPath().toString().removeprefix(root)
        if status.getLen() and "/_" not in relative_path and "/." not in relative_path:
            stream = fs.open(status.getPath())
            try:
                return bytes(stream.readNBytes(4)) == b"PAR1"
            finally:
                stream.close()
    return True


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a single small file, overwriting it if it exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string, such as a run report, to a single UTF-8 file."""
    write_bytes(spark, path, text.encode("utf-8"))
