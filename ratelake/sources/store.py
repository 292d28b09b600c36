"""Keyed current-state stores without MERGE.

A store is a folder of immutable batch partitions, ``{path}/_batch_id={n}``. An upsert writes one
partition per batch (rewriting that partition if the batch is replayed); the current state is the
latest row per key across all partitions, ordered by a sequence that travels with every row (the
message id, the file line, or several columns such as time, partition and offset). The state therefore does not depend on how the input was
split into batches, and a replayed batch changes nothing. Every write runs on the executors.

``compact`` folds the partitions into one base partition, so reads stay proportional to the
number of keys rather than to the history.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.operators.dedup import latest_by_key
from ratelake.session import list_dirs


@dataclass(frozen=True)
class KeyedStore:
    """A keyed table at ``path``: rows with ``key``, ordered by ``order`` and holding ``columns``.

    With ``accepted`` set, partitions may also hold rows that were gated out; only rows whose
    ``accepted`` column is true count towards the current state. ``schema`` gives the columns' types,
    so that a store without any batch reads as an empty table.
    """

    path: str
    key: str
    order: str | tuple[str, ...]
    columns: tuple[str, ...]
    accepted: str | None = None
    schema: T.StructType | None = None

    @property
    def sequence(self) -> list[str]:
        """The columns of ``order``."""
        return [self.order] if isinstance(self.order, str) else list(self.order)

    def _partition(self, batch_id: int | str) -> str:
        return f"{self.path}/_batch_id={batch_id}"

    def upsert(self, batch: DataFrame, batch_id: int | str) -> None:
        """Insert or wholly replace rows by key; never merges fields or deletes."""
        others = [c for c in self.columns if c != self.key and c not in self.sequence]
        rows = latest_by_key(batch.select(self.key, *self.sequence, *others),
                             self.key, self.order)
        rows.write.mode("overwrite").parquet(self._partition(batch_id))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Rewrite every partition named by the ``_batch_id`` column of ``rows``, and only those.

        Each rewritten partition must receive at least one row (an empty frame leaves it alone).
        """
        (rows.repartition("_batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch_id").parquet(self.path))

    def history(self, spark: SparkSession) -> DataFrame | None:
        """Every stored row version, or None before the first write."""
        if not list_dirs(spark, self.path):
            return None
        return spark.read.option("basePath", self.path).parquet(self.path) \
            .withColumn("_batch_id", F.col("_batch_id").cast("bigint"))

    def current(self, spark: SparkSession, with_order: bool = False) -> DataFrame:
        """The current row of every key (unordered)."""
        hist = self.history(spark)
        if hist is None:
            if self.schema is None:
                raise FileNotFoundError(f"store {self.path} has no batches yet")
            order = [T.StructField(c, T.LongType()) for c in self.sequence if with_order and c not in self.columns]
            return spark.createDataFrame([], T.StructType([*self.schema.fields, *order])).select(
                *self.columns, *[f.name for f in order])
        if self.accepted:
            hist = hist.where(F.col(self.accepted)).drop(self.accepted)
        latest = latest_by_key(hist.drop("_batch_id"), self.key, self.order)
        order = [c for c in self.sequence if with_order and c not in self.columns]
        return latest.select(*self.columns, *order)

    def compact(self, spark: SparkSession, new_path: str, base_id: int = 0) -> "KeyedStore":
        """Write the current state as the single partition of a new store at ``new_path``.

        Later batches go to the new store, so reads scan one row per key plus recent batches.
        """
        rows = self.current(spark, with_order=True)
        if self.accepted:
            rows = rows.withColumn(self.accepted, F.lit(True))
        rows.write.mode("overwrite").parquet(f"{new_path}/_batch_id={base_id}")
        return replace(self, path=new_path)


def keyed_upsert(batch: DataFrame, store: KeyedStore, batch_id: int | str) -> None:
    """Insert each row of ``batch`` or replace the whole stored row with its key."""
    store.upsert(batch, batch_id)


def scan_current(spark: SparkSession, store: KeyedStore) -> DataFrame:
    """Every current row of ``store``, unordered."""
    return store.current(spark)
