"""Intermediate tables: written once to the shared folder, read back, and removed when used up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.session import run_folder

#: Tables up to this size go to every task; larger ones are joined by shuffling.
BROADCAST_BYTES = 32 << 20


def share_package(spark: SparkSession) -> None:
    """Let Python workers that see the same folders import this package from where the driver did."""
    folder = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in known:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([p for p in known if p] + [folder])


class Workspace:
    """A new folder of one run under the shared checkpoint folder.

    Writing a step and reading it back cuts its lineage: a lost executor repeats no earlier step.
    """

    def __init__(self, spark: SparkSession, job: str):
        share_package(spark)
        self.spark = spark
        self.path = run_folder(spark, job)
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str, **options) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it as read from there."""
        target = f"{self.path}/{name}"
        df.write.options(**options).parquet(target)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(target)

    def side(self, df: DataFrame, name: str) -> DataFrame:
        """``save``, for one side of a join: marked for broadcasting if what was written is small enough."""
        saved = self.save(df, name)
        path, fs = self._fs(name)
        return F.broadcast(saved) if fs.getContentSummary(path).getLength() <= BROADCAST_BYTES else saved

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no later step reads."""
        for name in names:
            if name in self._written:
                path, fs = self._fs(name)
                fs.delete(path, True)
                self._written.discard(name)

    def _fs(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
