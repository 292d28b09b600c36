"""Bounded labelled samples for fitting classifiers, and the fold that stays unseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelake.llm.tables import share_package


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of ids that no classifier learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(text, label)`` of at most ``per_class`` labelled documents of either class.

    ``docs`` has ``(doc_id, text)``. The sample is the same in every run: the ids with the least
    hashes. The ids are few by this bound, so they are broadcast. Of rows that share an id, one counts.
    """
    share_package(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label"))
    known = known.where("doc_id is not null and label in (0, 1)")
    picks = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picks[0].unionByName(picks[1])), "doc_id").groupBy("doc_id", "label").agg(
        F.max("text").alias("text")).select("text", "label")
