"""Document quality by nearest-neighbour voting in a latent-semantic space.

A text's terms are the three-character runs of character classes (upper case, lower case, digit,
space, line break, sentence mark, symbol, other) and how soon words return. Both describe how a text
is written, not what it is about, so they carry over between languages. Term frequencies, weighted by
rarity, are projected on the leading singular directions of a bounded labelled sample. The sample's
vectors go to every task; blocks of documents are multiplied with all of them, which gives exact
cosines, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.labelled import held_out, labelled_sample
from ratelake.llm.text import NON_SPACE, TextBlock, find_words, hash_words, text_blocks

#: Most labelled documents of either class that the sample holds.
SAMPLE_PER_CLASS = 2000
DIMENSIONS = 48
NEIGHBOURS = 25
#: Votes weigh the similarity to this power.
SHARPNESS = 8
BLOCK_ROWS = 256

_CLASSES = np.full(256, 7, dtype=np.uint8)
for _code, _members in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                                  b" \t\r\x0b\x0c", b"\n", b".,;:", b"#*$%&|<>"]):
    _CLASSES[list(_members)] = _code
_CLASSES[128:] = 1
_RUNS, _GAPS, _LENGTHS = 512, 16, 8
TERMS = _RUNS + _GAPS + _LENGTHS


def term_counts(block: TextBlock) -> np.ndarray:
    """Rows x terms: runs of character classes, gaps between repeats of a word, and text length."""
    rows = len(block.offsets) - 1
    sizes = np.diff(block.offsets)
    row = np.repeat(np.arange(rows), sizes)
    c = _CLASSES[block.data].astype(np.int64)
    inside = row[2:] == row[:-2]
    runs = (row[2:] * _RUNS + c[:-2] * 64 + c[1:-1] * 8 + c[2:])[inside]
    out = np.zeros((rows, TERMS), dtype=np.float32)
    out[:, :_RUNS] = np.bincount(runs, minlength=rows * _RUNS).reshape(rows, _RUNS)
    words = find_words(block, NON_SPACE)
    hashes = hash_words(block.data, words.starts, words.ends)
    of = np.repeat(np.arange(rows), words.counts)
    order = np.lexsort((hashes, of)) if len(hashes) else np.zeros(0, np.int64)
    again = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
    gap = np.minimum(np.log2(np.diff(order)[again]).astype(np.int64), _GAPS - 1) if len(order) else np.zeros(0, np.int64)
    out[:, _RUNS:_RUNS + _GAPS] = np.bincount(of[order][1:][again] * _GAPS + gap, minlength=rows * _GAPS).reshape(rows, _GAPS)
    length = np.minimum(np.log2(sizes + 1) / 2, _LENGTHS - 1).astype(np.int64)
    out[np.arange(rows), _RUNS + _GAPS + length] = 1
    return out


def _damped(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class NeighbourModel:
    """Projection of weighted terms, and the labelled vectors that vote."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        out = np.empty(len(counts))
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(counts), BLOCK_ROWS):
            near = _unit(_damped(counts[at:at + BLOCK_ROWS]) @ self.projection) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-3).astype(np.float64) ** SHARPNESS
            out[at:at + BLOCK_ROWS] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0.0, 1.0)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        counts = [c.tobytes() for c in term_counts(block)]
        yield pa.RecordBatch.from_arrays([block.rows.column("label"), pa.array(counts, pa.binary())], names=["label", "terms"])


def fit_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality",
                per_class: int = SAMPLE_PER_CLASS) -> NeighbourModel:
    """Learn from at most ``per_class`` labelled documents of either class.

    ``docs`` has ``(doc_id, text)``. Without any labelled document every score is 0.5.
    """
    rows = labelled_sample(docs, labels, label, per_class).mapInArrow(_count_terms, "label int, terms binary").collect()
    rows.sort(key=lambda r: (r.label, bytes(r.terms)))
    counts = np.array([np.frombuffer(r.terms, np.float32) for r in rows], dtype=np.float32).reshape(-1, TERMS)
    damped = _damped(counts)
    rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1
    weighted = damped * rarity
    _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    projection = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return NeighbourModel(projection, _unit(damped @ projection), np.array([r.label for r in rows], dtype=np.float64))


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text has label 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(shared.value.scores(term_counts(block)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def keep_quality(docs: DataFrame, model: NeighbourModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield block.rows.filter(pa.array(shared.value.scores(term_counts(block)) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
