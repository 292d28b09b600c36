"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut the same bytes, so tokens of one side overlap tokens of the other. Groups are the
stretches between places where tokens of both sides end. They are found by pointer jumping: every token
points to the farthest-right token that overlaps it, and squaring the pointers a few times brings each
token to the last one of its group, which names the group.

How often two ids overlap is counted over all documents. The commonest pairs, a table of bounded size, go
to every task; what rare pairs remain in a document is joined by shuffling.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import Workspace
from ratelake.llm.text import TextBlock, hash_words, text_blocks

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of white space from this length on need the slower of two equal encoders.
LONG_BLANK = 10_000
#: Pairs of ids sent to every task: 12 bytes each.
COMMON_PAIRS = 4_000_000
#: Stretches of text whose tokens a worker remembers; beyond that it starts afresh.
REMEMBERED = 500_000
#: Tokens of one side that a task links at a time.
STEP = 500_000


class ByteTokenizer:
    """Byte-level tokens of a tokenizer file, and the bytes of each id."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.slow = Tokenizer.from_str(definition)
        self.slow.encode_special_tokens = True
        special = {t for t, token in self.slow.get_added_tokens_decoder().items() if token.special}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(letters[c] for c in token): i for token, i in self.slow.get_vocab().items() if i not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.entries = [b""] * (1 + max(ranks.values()))
        for entry, i in ranks.items():
            self.entries[i] = entry

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.slow.encode(t, add_special_tokens=False).ids if len(t) >= LONG_BLANK and re.search(r"\s{%d}" % LONG_BLANK, t)
                else self.fast.encode_ordinary(t) for t in texts]


class PieceTokenizer:
    """Tokens of a piece model, which puts a space before the text, and the bytes of each id."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.entries = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def digits(count: int) -> np.ndarray:
    """Ids below ``count`` as text, one a row, with room for a separator and 0 bytes at the end."""
    return np.array([str(i) for i in range(count)], f"S{len(str(count)) + 1}").view(np.uint8).reshape(count, -1)


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the overlapping tokens of either side, whose last tokens end together."""
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token, those of side a first, the last token of side a in its group."""
    n = len(a_ends)
    ends = np.concatenate([a_ends, b_ends])
    follower = np.concatenate([np.searchsorted(b_ends, a_ends) + n, np.searchsorted(a_ends, b_ends)])
    here = np.arange(len(ends))
    pointer = np.where((ends[follower] > ends) | ((ends[follower] == ends) & (here >= n)), follower, here)
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer
        pointer = farther


def ends_of(names: np.ndarray) -> np.ndarray:
    """Whether each token is the last of its side in its group."""
    return np.diff(names, append=-1) != 0


def spread(at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin ``at`` and have ``sizes``, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(at - np.cumsum(sizes) + sizes, sizes)


def spaced(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The block's texts with a space before each that is not empty, and the rows' offsets."""
    filled = np.diff(block.offsets) > 0
    return np.insert(block.data, block.offsets[:-1][filled], 32), block.offsets + np.concatenate([[0], np.cumsum(filled)])


def stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut texts so that both tokenizers give the same tokens for the parts as for the whole.

    No token holds a space after another character. So texts are cut before a space that follows one,
    unless that may itself be white space or the space ends the text.
    """
    visible = (data > 32) & (data < 127)
    visible[1:] |= data[:-1] == 0xC3
    cut = data == 32
    cut[1:] &= visible[:-1]
    cut[offsets[1:][offsets[1:] > 0] - 1] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class Aligner:
    """Tokens and groups of text blocks for one pair of tokenizers, encoding each distinct stretch once."""

    def __init__(self, byte_definition: str, piece_model: bytes):
        self.sides = ByteTokenizer(byte_definition), PieceTokenizer(piece_model)
        self.sizes = [np.array([len(e) for e in side.entries]) for side in self.sides]
        self.kinds = [np.min_scalar_type(len(sizes)) for sizes in self.sizes]
        self.digits = [digits(len(sizes)) for sizes in self.sizes]
        self.lengths = [np.count_nonzero(d, axis=1) for d in self.digits]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.whole = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.at, self.counts, self.ids = ([np.zeros(0, np.int64)] * 2 for _ in range(3))

    def _learn(self, keys: np.ndarray, texts: list[bytes]) -> None:
        """Encode new stretches, each beginning with a space."""
        strings, place, whole = [t.decode() for t in texts], np.searchsorted(self.keys, keys), np.ones(len(keys), bool)
        for k, side in enumerate(self.sides):
            ids = side.encode([t[k:] for t in strings])
            whole &= [b"".join(map(side.entries.__getitem__, i)) == t for i, t in zip(ids, texts)]
            counts = np.array([len(i) for i in ids], np.int64)
            self.at[k] = np.insert(self.at[k], place, len(self.ids[k]) + np.cumsum(counts) - counts)
            self.counts[k] = np.insert(self.counts[k], place, counts)
            self.ids[k] = np.concatenate([self.ids[k], np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())])
        self.keys, self.whole = np.insert(self.keys, place, keys), np.insert(self.whole, place, whole)

    def encode(self, block: TextBlock) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by either side, and where each row's begin and the last ends."""
        data, offsets = spaced(block)
        starts = stretches(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(hash_words(data, starts, ends, fold_case=False), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = np.searchsorted(self.keys, hashes, "right") == np.searchsorted(self.keys, hashes)
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        place = np.searchsorted(self.keys, hashes)[which]
        row = np.searchsorted(offsets, starts, "right") - 1
        lost = np.zeros(len(offsets) - 1, bool)
        lost[row[~self.whole[place]]] = True
        ids, stops = [], []
        for k in range(2):
            counts = np.where(lost[row], 0, self.counts[k][place])
            ids.append(self.ids[k][spread(self.at[k][place], counts)])
            stops.append(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)])
        return ids, stops

    def groups(self, ids: list[np.ndarray], stops: list[np.ndarray]) -> tuple[np.ndarray, list[str]]:
        """Number and digest of each row's groups."""
        rows = len(stops[0]) - 1
        if not len(ids[0]):
            return np.zeros(rows, np.int64), [""] * rows
        last = last_of_group(*(np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)))
        names = last[:len(ids[0])], last[len(ids[0]):]
        width, written = max(d.shape[1] for d in self.digits), []
        for k, separator in enumerate(b"|;"):
            part = np.zeros((len(ids[k]), width), np.uint8)
            part[:, :self.digits[k].shape[1]] = self.digits[k][ids[k]]
            part[np.arange(len(part)), self.lengths[k][ids[k]]] = np.where(ends_of(names[k]), separator, ord(","))
            written.append(part)
        text = np.concatenate(written)[np.argsort(np.concatenate([2 * names[0], 2 * names[1] + 1]), kind="stable")]
        sums, bounds = [], (stops[0] + stops[1]).tolist()
        for a, b in zip(bounds, bounds[1:]):
            part = text[a:b].ravel()
            sums.append(hashlib.sha256(part[part != 0][:-1]).hexdigest() if b > a else "")
        return np.diff(np.concatenate([[0], np.cumsum(ends_of(names[0]))])[stops[0]]), sums


_aligners: dict[int, Aligner] = {}


def _aligner(definitions) -> Aligner:
    """The worker's aligner; loading the vocabularies takes seconds."""
    key = hash(definitions.value)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*definitions.value)
    return _aligners[key]


TOKENS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, a_ids binary, b_ids binary"


def _tokens(definitions):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definitions)
        for block in text_blocks(batches, "text"):
            ids, stops = aligner.encode(block)
            groups, sums = aligner.groups(ids, stops)
            packed = []
            for side, at, kind in zip(ids, stops, aligner.kinds):
                raw, at = side.astype(kind).tobytes(), (kind.itemsize * at).tolist()
                packed.append(pa.array([raw[a:b] for a, b in zip(at, at[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), *(pa.array(np.diff(at)) for at in stops), pa.array(groups), pa.array(sums), *packed],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a_ids", "b_ids"])
    return run


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of tokenised rows so that each part holds about ``STEP`` tokens."""
    for batch in batches:
        ends, at = np.cumsum(batch.column("n_a").to_numpy()), 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, STEP + (ends[at - 1] if at else 0), "right")))
            yield batch.slice(at, to - at)
            at = to


def _linked(definitions, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each link's pair of ids as one number, and the offsets of the batch's rows in them."""
    aligner = _aligner(definitions)
    a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind) for c, kind in zip(("a_ids", "b_ids"), aligner.kinds))
    a_ends, b_ends = np.cumsum(aligner.sizes[0][a]), np.cumsum(aligner.sizes[1][b])
    i, j = links(a_ends, b_ends)
    pairs = b[j].astype(np.int64) << 32 | a[i].astype(np.int64)
    stops = np.concatenate([[0], np.cumsum(batch.column("n_a").to_numpy())])
    return pairs, np.searchsorted(i, stops)


def _pair_counts(definitions):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            pairs, n = np.unique(_linked(definitions, batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])
    return run


SCORES = "row bigint, n_links bigint, n_best bigint, count_sum bigint, rest array<bigint>"


def _scores(definitions, common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = common.value
        for batch in _steps(batches):
            pairs, stops = _linked(definitions, batch)
            distinct, which = np.unique(pairs, return_inverse=True)
            place = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
            value = np.where(known[place] == distinct, counts[place], 0)[which] if len(known) else np.zeros(len(pairs), np.int64)
            missing = value == 0
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[stops]) for x in (value < 0, np.abs(value))]
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(missing)])[stops].astype(np.int32)), pa.array(pairs[missing]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(stops)), *map(pa.array, sums), rest],
                                             names=["row", "n_links", "n_best", "count_sum", "rest"])
    return run


def _at_most(pairs: DataFrame, limit: int) -> int:
    """The least power of two that at most ``limit`` pairs reach with their count."""
    sizes = {r.size: r["count"] for r in pairs.groupBy(F.length(F.bin("n")).alias("size")).count().collect()}
    least, held = max(sizes, default=0) + 1, 0
    while least > 1 and held + sizes.get(least - 1, 0) <= limit:
        least -= 1
        held += sizes.get(least, 0)
    return 2 ** (least - 1)


def align_tokens(spark: SparkSession, docs: DataFrame, *, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None,
                 common_pairs: int = COMMON_PAIRS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every document.

    Side a is a byte-level vocabulary, side b a piece model; by default both come from the folder that the
    environment variable TOKENIZER_DIR names, read by the driver only. Both encode the text after a
    space. A link is a pair of overlapping tokens, and its count the number of links in all documents with
    the same two ids. ``n_best`` counts the links whose count is the highest of their b id; ``count_sum``
    adds all links' counts. ``groups_sha256`` digests the ids of each group.

    Texts that are null, empty, or that a side does not give back byte for byte have no tokens: their
    numbers are 0 and their digest is empty. Repeated rows are each aligned and counted. Other columns are
    ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, \
            open(piece_vocabulary or os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
        definitions = spark.sparkContext.broadcast((a.read(), b.read()))
    work = Workspace(spark, "token_alignment")
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    tokens = work.save(source.mapInArrow(_tokens(definitions), TOKENS).withColumn("row", F.monotonically_increasing_id()),
                       "tokens", compression="zstd")
    counted = tokens.select("n_a", "a_ids", "b_ids").mapInArrow(_pair_counts(definitions), "pair bigint, n bigint")
    pairs = work.save(counted.groupBy("pair").agg(F.sum("n").alias("n")), "pairs")

    # One row for each id of side b at most, so this is small by the size of its vocabulary.
    best = pairs.groupBy(F.shiftright("pair", 32).alias("b")).agg(F.max("n").alias("highest"))
    judged = pairs.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("b")).select(
        "pair", F.when(F.col("n") == F.col("highest"), -F.col("n")).otherwise(F.col("n")).alias("value"))
    least = _at_most(pairs, common_pairs)
    frequent = judged.where(F.abs("value") >= least).toArrow()
    known, counts = (frequent.column(c).to_numpy() for c in ("pair", "value"))
    order = np.argsort(known)
    common = spark.sparkContext.broadcast((known[order], counts[order]))

    scores = tokens.select("row", "n_a", "a_ids", "b_ids").mapInArrow(_scores(definitions, common), SCORES)
    scores = work.save(scores, "scores")
    rest = scores.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").count().join(
        judged.where(F.abs("value") < least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("value") < 0, F.col("count")).otherwise(0)).alias("rare_best"), F.sum(F.abs("value") * F.col("count")).alias("rare_sum"))
    return tokens.join(scores.drop("rest"), "row").join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens by two vocabularies, aligned."""
    return align_tokens(spark, spark.read.parquet(f"{root}/documents.parquet"))
