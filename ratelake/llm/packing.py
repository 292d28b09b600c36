"""Packing tokenised documents into training sequences with minimum bin slack.

Documents are tokenised where they lie; only pieces' lengths travel. How many pieces have each length
is a table of at most ``capacity`` rows whatever the corpus holds, and the plan is made from it: for
each sequence the longest open piece is taken, a bitset dynamic programme over the lengths still
available finds the combination that fills the rest best, and the whole combination is removed, as
often as the remaining pieces allow. Pieces of one length are interchangeable, so each finds its place
from its rank among them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.llm.tables import Workspace
from ratelake.llm.text import NON_SPACE, find_words, hash_words, text_blocks

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Words whose token ids a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Pieces that one ranking bucket holds on average.
BUCKET_PIECES = 200_000


class WordTokenizer:
    """Token ids of whole texts, tokenising each distinct word once.

    For tokenizers that drop white space, and so treat the words between it independently.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        got = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        of = np.array(got.word_ids, dtype=np.int64) if got.ids else np.zeros(0, np.int64)
        sizes = np.bincount(of, minlength=len(words))
        at = len(self.ids) + np.cumsum(sizes) - sizes
        places = np.searchsorted(self.keys, keys)
        self.keys, self.at = np.insert(self.keys, places, keys), np.insert(self.at, places, at)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.ids = np.concatenate([self.ids, np.array(got.ids, dtype=np.uint32)])

    def encode(self, block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each row's followed by ``end_id``, and the offsets of the rows in them."""
        words = find_words(block, NON_SPACE)
        hashes, first, inverse = np.unique(hash_words(block.data, words.starts, words.ends, fold_case=False),
                                           return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        place = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == hashes[inside]
        if not known.all():
            raw, new = block.data.tobytes(), first[~known]
            self._learn(hashes[~known], [raw[a:b].decode("utf-8", "replace")
                                         for a, b in zip(words.starts[new].tolist(), words.ends[new].tolist())])
            place = np.searchsorted(self.keys, hashes)
        at = np.insert(self.at[place][inverse], words.first[1:], len(self.ids))
        sizes = np.insert(self.sizes[place][inverse], words.first[1:], 1)
        stops = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(stops[-1]) + np.repeat(at - stops[:-1], sizes)
        ids = np.append(self.ids, np.uint32(end_id))[source]
        return ids, np.concatenate([[0], stops[words.first[1:] + np.arange(1, len(words.first))]])


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces(definition, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        if text not in _tokenizers:
            _tokenizers[text] = WordTokenizer(text)
        tokenizer = _tokenizers[text]
        for block in text_blocks(batches, "text"):
            ids, offsets = tokenizer.encode(block, end_id)
            totals = np.diff(offsets)
            cuts = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), cuts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            start = piece * capacity
            length = np.minimum(totals[row] - start, capacity)
            raw, lo = memoryview(ids.astype("<u4").tobytes()), offsets[:-1][row] + start
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(lo.tolist(), (lo + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(sums, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` best, by subset sums in a bitset.

    ``counts`` gives the pieces available by length. Longer pieces are tried first; the search ends as
    soon as the room can be filled exactly.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, chunk = min(counts[length], room // length), 1
        while left:
            take = min(chunk, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left, chunk = left - take, 2 * chunk
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, from how many there are of each length.

    Each row ``(length, rank, sequence, copies, offset)`` says: pieces of this length from this rank on
    stand in this and the following sequences, ``copies`` in each, side by side from ``offset``.
    """
    left, used, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        parts = fullest({k: v for k, v in left.items() if v}, capacity - longest)
        left[longest] += 1
        parts[longest] = parts.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in parts.items()), 0
        for length, n in sorted(parts.items(), reverse=True):
            plan.append((length, used[length], sequence, n, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack_documents(spark: SparkSession, docs: DataFrame, *, vocabulary: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document.

    A document is its token ids and ``end_id``. Only documents longer than ``capacity`` are cut.
    ``vocabulary`` is a tokenizer file, by default the word vocabulary in the folder that the environment
    variable TOKENIZER_DIR names; only the driver reads it. Null and empty texts are packed as ``end_id``
    alone. Repeated rows are each packed. Other columns of ``docs`` are ignored.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    work = Workspace(spark, "packing")
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = work.save(source.mapInArrow(_pieces(definition, capacity, end_id),
                                         "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(plan_sequences(counts, capacity), dtype=np.int64).reshape(-1, 5)
    plan = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    buckets = 1 + sum(counts.values()) // BUCKET_PIECES
    placed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = placed.groupBy("length", "bucket").count().select(
        "length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"))
    ranked = placed.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1).join(before, ["length", "bucket"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = table[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            nth = rank - row[:, 1]
            copies = np.maximum(row[:, 3], 1)
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array(row[:, 2] + nth // copies), pa.array(row[:, 4] + nth % copies * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))
