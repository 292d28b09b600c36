"""Spelling variants: words of a corpus that differ by one letter, found by walking a trie.

The vocabulary forms a trie, kept as a distributed edge table: for each node, the pairs of letters that
lead on from it. A state is a word, a position in it, a node, and the edits made. Every word lies in the
trie itself, so its states without edits are known from the start; joined with the edge table they take
one edit and one exact letter. From then on the word must match exactly: at each further level the
states that are left follow longer edges, until they reach the end of a word, which is a neighbour.

A second trie holds the words backwards. Each word makes its edits in its second half only, forwards in
one trie and backwards in the other, so no state starts near a root, where most edges are. Nodes are named
by a hash of the letters that lead to them, which can be computed from the word without walking.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import Workspace
from ratelake.llm.text import LOWER, find_runs, hash_words, power_tables, text_blocks

SHORTEST, LEAST_COUNT, LEAST_RATIO = 7, 2, 10
#: One occurrence in so many loses a letter.
THINNING = 31
#: Factor by which edges grow from level to level.
REACH = 8
BLOCK = 4 << 20

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[65:91] = ASCII_LETTER[97:123] = True
#: First byte of the two that encode each of the letters from U+00C0 to U+00FF.
LEAD = 0xC3
#: Random codes of letters (0: end of the word), forwards and backwards.
CODES = np.random.default_rng(7).integers(1, 2**63, (2, 128), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Checksums:
    """CRC-32 of a prefix and a word, from the checksums of both."""

    def __init__(self):
        self.tables: dict[int, np.ndarray] = {}

    def _table(self, size: int) -> np.ndarray:
        """What each byte of the prefix's checksum adds to that of a word of ``size`` bytes."""
        if size not in self.tables:
            zeros = bytes(size)
            plain, table = zlib.crc32(zeros), np.zeros((4, 256), np.uint32)
            for bit in range(32):
                k, b = divmod(bit, 8)
                table[k, 1 << b:2 << b] = table[k, :1 << b] ^ np.uint32(zlib.crc32(zeros, 1 << bit) ^ plain)
            self.tables[size] = table
        return self.tables[size]

    def joined(self, prefixes: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(sizes, return_inverse=True)
        tables = np.stack([self._table(s) for s in distinct.tolist()]) if len(distinct) else np.zeros((0, 4, 256), np.uint32)
        out = words.copy()
        for k in range(4):
            out ^= tables[which, k, prefixes >> np.uint32(8 * k) & np.uint32(255)]
        return out


def _word_counts(shortest: int, thinning: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = Checksums()
        for block in text_blocks(batches, "text", BLOCK):
            lead = block.data == LEAD
            inside = ASCII_LETTER[block.data] | lead
            inside[1:] |= lead[:-1]
            words = find_runs(block, inside)
            letters = np.concatenate([[0], np.cumsum(~lead)])
            raw = LOWER[block.data].tobytes()
            _, first, which = np.unique(hash_words(block.data, words.starts, words.ends), return_index=True, return_inverse=True)
            texts = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            lengths = (letters[words.ends] - letters[words.starts])[first]
            prefixes = np.array([zlib.crc32(f"{'' if d is None else d}:".encode()) for d in block.rows.column("doc_id").to_pylist()], np.uint32)
            own = np.array([zlib.crc32(t) for t in texts], np.uint32)
            sums = checksums.joined(np.repeat(prefixes, words.counts), own[which], (words.ends - words.starts))
            thinned = sums % thinning == 0
            counts = np.bincount(which[~thinned], minlength=len(texts))
            kept = np.flatnonzero((counts > 0) & (lengths >= shortest))
            out, n = [texts[i].decode() for i in kept.tolist()], counts[kept].tolist()
            which, sums = which[thinned], sums[thinned]
            long = lengths[which] > shortest
            for i, place in zip(which[long].tolist(), (sums[long] % lengths[which[long]]).tolist()):
                text = texts[i].decode()
                out.append(text[:place] + text[place + 1:])
                n.append(1)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])
    return run


class Walks:
    """The ways of a block's words through a trie: one step for each letter and for the end."""

    def __init__(self, block, backwards: bool):
        lead = block.data == LEAD
        letters = np.where(block.data < 128, block.data - 96, block.data - 101)[~lead].astype(np.uint8)
        first = np.concatenate([[0], np.cumsum(~lead)])[block.offsets]
        sizes = np.diff(first)
        if backwards:
            letters = letters[np.repeat(first[:-1] + first[1:] - 1, sizes) - np.arange(len(letters))]
        self.codes = CODES[int(backwards)]
        self.letters = np.insert(letters, first[1:], 0)
        self.first = first + np.arange(len(first))
        self.sizes = sizes
        self.word = np.repeat(np.arange(len(sizes)), sizes + 1)
        self.place = np.arange(len(self.letters)) - self.first[self.word]
        self.up = power_tables(int(sizes.max(initial=0)) + 2)[0]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[self.letters] * self.up[self.place])])
        self.next = np.append(self.letters[1:], np.uint8(0))
        self.next[self.first[1:] - 1] = 0

    @property
    def nodes(self) -> np.ndarray:
        """The node before each step."""
        return self.sums[:-1] - self.sums[self.first[self.word]]

    @property
    def ends(self) -> np.ndarray:
        """The node after each word's end."""
        return self.sums[self.first[1:]] - self.sums[self.first[:-1]]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "word"):
        yield pa.RecordBatch.from_arrays([*block.rows.columns, _signed(Walks(block, False).ends), _signed(Walks(block, True).ends)],
                                         names=["word", "n", "id", "back"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of the second halves with two letters that follow it."""
    for block in text_blocks(batches, "word"):
        for backwards in (False, True):
            walks = Walks(block, backwards)
            there = walks.place >= ((walks.sizes - 1 + backwards) // 2)[walks.word]
            pair = walks.letters.astype(np.int16) << 7 | walks.next
            yield pa.RecordBatch.from_arrays([_signed(walks.nodes[there]), pa.array(pair[there])], names=["node", "letters"])


STATES = "word bigint, node bigint, place int, backwards boolean, letter smallint, next smallint, ahead array<bigint>"


def _states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States without edits in the second half of each word, with hashes of the letters ahead."""
    for block in text_blocks(batches, "word"):
        names = block.rows.column("id").to_numpy()
        for backwards in (False, True):
            walks = Walks(block, backwards)
            at = np.flatnonzero(walks.place >= ((walks.sizes + backwards) // 2)[walks.word])
            word, end = walks.word[at], walks.first[walks.word[at] + 1]
            base = walks.sums[np.minimum(at + 1, end)]
            reaches = [REACH]
            while reaches[-1] < len(walks.up):
                reaches.append(reaches[-1] * REACH)
            stops = np.concatenate([[0], np.cumsum(1 + sum((at + 1 + r < end).astype(np.int64) for r in reaches))])
            ahead = np.zeros(stops[-1], np.uint64)
            ahead[stops[1:] - 1] = walks.sums[end] - base
            for level, r in enumerate(reaches):
                on = np.flatnonzero(at + 1 + r < end)
                ahead[stops[on] + level] = walks.sums[at[on] + 1 + r] - base[on]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[word]), _signed(walks.nodes[at]), pa.array(walks.place[at].astype(np.int32)), pa.array(np.full(len(at), backwards)),
                 pa.array(walks.letters[at].astype(np.int16)), pa.array(walks.next[at].astype(np.int16)),
                 pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), _signed(ahead))],
                names=["word", "node", "place", "backwards", "letter", "next", "ahead"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States after one edit and one exact letter, with the nodes that they must pass from there.

    A letter is replaced by a later one or added. Removals and the other replacements are the same pairs
    of words seen from the other side.
    """
    for batch in batches:
        word, node, place, backwards, letter, following = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        node, side = node.view(np.uint64), backwards.astype(np.int64)
        up = power_tables(int(place.max(initial=0)) + 2)[0]
        edges, ahead = batch.column("edges"), batch.column("ahead")
        row = np.repeat(np.arange(len(word)), np.asarray(edges.value_lengths()))
        pair = edges.flatten().to_numpy()
        new, then = pair >> 7, pair & 127
        counts = np.asarray(ahead.value_lengths()).astype(np.int64)
        begins, hashes = np.cumsum(counts) - counts, ahead.flatten().to_numpy().view(np.uint64)
        for added in (False, True):
            if added:
                fits = np.flatnonzero((new > 0) & (new != letter[row]) & (then == letter[row]))
            else:
                fits = np.flatnonzero((letter[row] > 0) & (new > letter[row]) & (then == following[row]))
            at = row[fits]
            sizes = counts[at]
            stops = np.concatenate([[0], np.cumsum(sizes)])
            each = np.repeat(np.arange(len(at)), sizes)
            path = hashes[np.arange(stops[-1]) - stops[each] + begins[at][each]]
            if added:
                path = (path + (CODES[side[at], letter[at]] * up[place[at]])[each]) * up[1]
            path = path + (node[at] + CODES[side[at], new[fits]] * up[place[at]])[each]
            yield pa.RecordBatch.from_arrays([pa.array(word[at]), pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), _signed(path))],
                                             names=["word", "path"])


def near_words(work: Workspace, vocabulary: DataFrame) -> DataFrame:
    """``(word, other)``: ids of words that differ by one letter, each pair once or more, in one direction.

    ``vocabulary`` has ``(word, id, back)``, the last two being the ends of the word in either trie.
    """
    edges = vocabulary.select("word").mapInArrow(_edges, "node bigint, letters smallint").groupBy("node").agg(F.collect_set("letters").alias("edges"))
    ends = vocabulary.select(F.explode(F.array("id", "back")).alias("node"), F.col("id").alias("other"))
    states = vocabulary.select("word", "id").mapInArrow(_states, STATES)
    frontier = states.join(edges, "node").select("word", "node", "place", "backwards", "letter", "next", "ahead", "edges").mapInArrow(
        _edited, "word bigint, path array<bigint>")
    level, found = 0, []
    while True:
        frontier = work.save(frontier, f"level_{level}")
        step = frontier.withColumn("node", F.col("path")[0])
        found.append(step.where(F.size("path") == 1).join(ends, "node").select("word", "other"))
        walking = step.where(F.size("path") > 1)
        if walking.isEmpty():
            break
        frontier = walking.join(edges.select("node"), "node").select("word", F.slice("path", 2, F.size("path")).alias("path"))
        level += 1
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs


def _roots(work: Workspace, forms: DataFrame) -> DataFrame:
    """``(id, root)``: where following ``(id, form_id)`` from each id ends."""
    roots, step = work.save(forms.select("id", F.col("form_id").alias("root")), "roots_0"), 0
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("farther"))
        moved = roots.join(onward, "root", "left")
        if moved.where("farther is not null").isEmpty():
            return roots
        step += 1
        roots = work.save(moved.select("id", F.coalesce("farther", "root").alias("root")), f"roots_{step}")


def spelling_variants(spark: SparkSession, docs: DataFrame, *, shortest: int = SHORTEST, least_count: int = LEAST_COUNT,
                      least_ratio: int = LEAST_RATIO, thinning: int = THINNING, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the documents.

    Words are runs of letters up to U+00FF with A-Z in lower case, of ``shortest`` letters or more and at
    least ``least_count`` occurrences ``n``. So that the corpus itself provides misspellings, an occurrence
    loses a letter if a checksum of document and word is divisible by ``thinning``; the checksum also picks
    the letter. ``n_near`` counts the words that differ by one letter added, removed or replaced. The
    commonest of them (of several, the first in code-point order) is the word's form if it occurs
    ``least_ratio`` times as often, and ``root`` is where following forms ends.

    Null and empty texts have no words. Repeated rows count each time. A null id counts as an empty one in
    the checksum. Other columns are ignored.
    """
    work = Workspace(spark, "spelling_variants")
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    counted = source.mapInArrow(_word_counts(shortest, thinning), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = work.save(counted.where(F.col("n") >= least_count).mapInArrow(_identified, "word string, n bigint, id bigint, back bigint"), "vocabulary")

    pairs = near_words(work, vocabulary).distinct()
    one = vocabulary.select(F.col("id").alias("word"), F.struct("id", "word", "n").alias("a"))
    two = vocabulary.select(F.col("id").alias("other"), F.struct("id", "word", "n").alias("b"))
    # Nodes are hashes, so the words themselves have the last say.
    sure = pairs.join(one, "word").join(two, "other").where(F.levenshtein("a.word", "b.word", 1) == 1)
    both = sure.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    near = both.groupBy(F.col("p.a.id").alias("id")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("p.b.n")).alias("less"), F.col("p.b.word").alias("form"), F.col("p.b.id").alias("form_id"))).alias("best"))
    judged = work.save(vocabulary.select("word", "n", "id").join(near, "id", "left").withColumn(
        "best", F.when(-F.col("best.less") >= least_ratio * F.col("n"), F.col("best"))), "judged")

    forms = judged.where("best is not null").select("id", F.col("best.form_id").alias("form_id"))
    roots = _roots(work, forms).join(vocabulary.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return judged.join(roots, "id", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), (-F.col("best.less")).alias("form_n"))


def document_spelling(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(spark, spark.read.parquet(f"{root}/documents.parquet"))
