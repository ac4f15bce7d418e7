"""Intermediate tables of multi-step jobs.

Iterative jobs write each step to the session's shared folder and read it back.
That cuts the lineage, and any executor can be lost without repeating earlier
steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from searchlens.session import new_output_dir


class Staging:
    """Tables of one run under a folder that this run makes and may remove."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_output_dir(spark, name)
        self._made: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/t{len(self._made)}"
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove every table saved so far."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for path in self._made:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query when the query ends.

    For jobs that save every step: otherwise the files of all steps stay on disk together.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def finish(result: DataFrame, staging: Staging) -> DataFrame:
    """Write ``result`` to its own folder, then remove the tables it came from."""
    kept = Staging(staging.spark, "result").save(result)
    staging.clear()
    return kept
