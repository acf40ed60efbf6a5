"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tally.session import new_run_dir

#: Nothing reads the shuffle files of a written table again, and long texts reach Python in batches of a few megabytes.
WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                 "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Use other session settings for a while."""
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation. The shuffle files behind ``df`` go as
    soon as it is written, so a job of many steps needs disk for its largest step, not for their sum.
    """
    path = new_run_dir(df.sparkSession, label)
    with _settings(df.sparkSession, WHILE_WRITING):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_of(spark: SparkSession) -> int:
    """Number of packed parts to deal keys to: the session's shuffle partitions, which follow the input's size."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a shared folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
