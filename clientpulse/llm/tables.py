"""Reading tables, and writing intermediate ones to the storage that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clientpulse.session import run_folder

#: Most bytes of rows that go to a Python worker at once while an intermediate table is written.
ARROW_BATCH_BYTES = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Batches bounded by bytes, not only by rows, for jobs that run inside: whole texts can be long."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written as Parquet under the shared folder and read back.

    What follows depends on files that every executor can read, so a lost executor
    repeats its own tasks only, never the steps before.
    """
    path = run_folder(df.sparkSession, job)
    with small_arrow_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
