"""Partitioned table files: Parquet by default, headerless CSV for the stored count layout.

Writes rebalance rows by their partition values first (an adaptive, skew-splitting
shuffle), so each day/hour folder gets a few well-sized files rather than one file per
input task, and a hot hour is split over several writers.

CSV settings keep text exact: fields are quoted as needed with `"` doubled inside,
leading and trailing spaces are kept, line breaks inside quoted fields are read back
(`multiLine`), an empty string is written `""`, and null is written `\\N`. The one text
that cannot survive CSV is a value that is exactly `\\N`, which reads back as null;
Parquet has no such limit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PARTITION_COLUMNS = ("day", "hour")
FORMATS = ("parquet", "csv")

CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def _check(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")


def write_partitioned(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "append",
    partition_by: tuple[str, ...] = PARTITION_COLUMNS,
    rebalance: bool = True,
    max_records_per_file: int | None = None,
) -> None:
    """Write `df` under `path` in Hive-style folders of `partition_by`."""
    _check(fmt)
    out = df.hint("rebalance", *partition_by) if rebalance and partition_by else df
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    if fmt == "csv":
        w.options(**CSV_OPTIONS).csv(path)
    else:
        w.parquet(path)


def read_partitioned(
    spark: SparkSession, path: str | list[str], schema: str, fmt: str = "parquet", base_path: str | None = None
) -> DataFrame:
    """Read a partitioned table with a declared schema (partition columns included, so
    `hour=08` stays the string `08`), or some of its files, given the table as `base_path`."""
    _check(fmt)
    r = spark.read.schema(schema)
    if base_path:
        r = r.option("basePath", base_path)
    if fmt == "csv":
        return r.options(**CSV_READ_OPTIONS).csv(path)
    return r.parquet(*([path] if isinstance(path, str) else path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (resolving a path fails at once when it does not;
    no file is read)."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException:
        return False
    return True


def _file_system(spark: SparkSession, path: str):
    """The session's Hadoop file system, and the path for it: the DataFrame API has no calls for single files."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder (atomic on HDFS and local file systems)."""
    (fs, s), (_, d) = _file_system(spark, src), _file_system(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted, without hidden ones; none if there is no such folder."""
    fs, p = _file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(name for name in names if name[0] not in "._")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    fs, p = _file_system(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    fs, p = _file_system(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
