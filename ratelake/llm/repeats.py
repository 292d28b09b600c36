"""Removal of passages that occur earlier in the collection, exact to the byte.

A byte goes if some string of ``length`` bytes around it also starts earlier: in a document of smaller id,
or further up in the same one. To bring equal strings together without comparing all texts, each string
is filed under its anchor: the 28 bytes in it whose hash is least, which are the same wherever the string
stands. Neighbouring strings share anchors, so a text is a sequence of runs, about one in 35 bytes, and
only runs whose anchor is repeated matter.

Later copies of whole texts go at once and take no part in the search, as the first copy holds all their
strings. Runs with equal surroundings are settled by their first occurrence. What remains are the edges of shared
passages, where surroundings differ. There, tasks build a suffix array over the surroundings that share a
core of 70 bytes; strings that begin alike are neighbours in it, and the first of each equal set stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.suffixes import suffix_array
from ratelake.llm.tables import Workspace
from ratelake.llm.text import hash_words, text_blocks

LENGTH = 100
ANCHOR_BYTES = 28
#: Bytes beside the anchor that strings must share to be compared; each string has so many on one side.
SIDE_BYTES = (LENGTH - ANCHOR_BYTES) // 2
#: Suffix arrays are built over symbols of so many bytes, in step with the anchor.
SYMBOL_BYTES = 8
SHARED_SYMBOLS = (LENGTH - SYMBOL_BYTES + 1) // SYMBOL_BYTES
#: Surroundings that one suffix array takes in; cores with more are settled string by string.
MOST_MEMBERS = 20_000
CHUNK_BYTES = 4 << 20


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _hash_strings(data: np.ndarray, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return hash_words(data, starts, starts + length, fold_case=False)


def _hash_at(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of equally long strings at places in any order."""
    order, out = np.argsort(at, kind="stable"), np.empty(len(at), np.uint64)
    out[order] = _hash_strings(data, at[order], length)
    return out


def anchored_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first start, number, anchor's place and hash."""
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = _hash_strings(data, np.arange(n - ANCHOR_BYTES + 1), ANCHOR_BYTES)
    bits = np.uint64(max(24, n.bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = _sliding_minimum((hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64)), LENGTH - ANCHOR_BYTES + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    anchor = (low - (least[first] & low)).astype(np.int64)
    return first, np.diff(np.append(first, len(least))), anchor, hashes[anchor]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        found = [anchored_runs(block.data[a:b])[3] for a, b in zip(block.offsets[:-1], block.offsets[1:]) if b - a >= LENGTH]
        if found:
            anchors, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts.astype(np.int32))], names=["anchor", "n"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        ids, parts = block.rows.column("doc_id").to_numpy(), []
        for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
            if b - a >= LENGTH:
                data = block.data[a:b]
                first, count, anchor, hashes = anchored_runs(data)
                around = _hash_strings(data, first, count + LENGTH - 1) ^ (anchor - first).astype(np.uint64)
                parts.append((hashes.view(np.int64), around.view(np.int64), np.full(len(first), ids[i]), first,
                              count.astype(np.int32), (anchor - first).astype(np.int32)))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                             names=["anchor", "around", "doc_id", "start", "n", "at"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings of a run, once for the strings that reach far right of the anchor, once for the others."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            rows = batch.slice(lo, 256)
            texts, out = rows.column("text"), []
            for i, (doc, runs) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("runs").to_pylist())):
                text = texts[i].as_py().encode()
                for run in runs:
                    s, e, a = run["start"], run["start"] + run["n"], run["start"] + run["at"]
                    middle = min(max(a - SIDE_BYTES, s), e)
                    for start, end, core in ((s, middle, a - SIDE_BYTES), (middle, e, a)):
                        if start < end:
                            key = hashlib.blake2b(text[core:core + ANCHOR_BYTES + SIDE_BYTES], digest_size=8).digest()
                            out.append((int.from_bytes(key, "little", signed=True), doc, start, end - start,
                                        (a - start) % SYMBOL_BYTES, text[start:end + LENGTH - 1]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    names=["core", "doc_id", "start", "n", "step", "bytes"])


def repeated_starts(texts: list[bytes], step: np.ndarray, count: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings that an earlier place also holds, as rows of ``texts`` and starts within them.

    Row i begins at byte ``start[i]`` of document ``doc[i]``; its first ``count[i]`` starts are judged, and
    its symbols begin at byte ``step[i]``.
    """
    sizes = np.array([len(t) for t in texts])
    data, base = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes
    symbols = (sizes - step) // SYMBOL_BYTES
    row = np.repeat(np.arange(len(texts)), symbols)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(symbols) - symbols, symbols)
    at = base[row] + step[row] + nth * SYMBOL_BYTES
    values = np.ascontiguousarray(data[at[:, None] + np.arange(SYMBOL_BYTES)]).view("<u8").reshape(-1)
    string = np.zeros(len(row) + len(texts), np.int64)
    place = np.arange(len(row)) + row
    string[place] = np.unique(values, return_inverse=True)[1] + 1
    of = np.full(len(string), -1)
    of[place] = np.arange(len(row))

    order = of[suffix_array(string)]
    order = order[order >= 0]
    order = order[nth[order] + SHARED_SYMBOLS <= symbols[row[order]]]
    begin = _hash_at(data, at[order], SHARED_SYMBOLS * SYMBOL_BYTES)
    new = np.concatenate([[True], begin[1:] != begin[:-1]]) if len(order) else np.zeros(0, bool)
    group = np.cumsum(new) - 1
    several = np.bincount(group)[group] > 1 if len(order) else np.zeros(0, bool)
    order, group = order[several], group[several]

    starts = (at[order] - base[row[order]])[:, None] - np.arange(SYMBOL_BYTES)
    valid = (starts >= 0) & (starts < count[row[order]][:, None])
    r, s, g = np.repeat(row[order], valid.sum(axis=1)), starts[valid], np.repeat(group, valid.sum(axis=1))
    whole = _hash_at(data, base[r] + s, LENGTH)
    by = np.lexsort((start[r] + s, doc[r], whole, g))
    same = (whole[by][1:] == whole[by][:-1]) & (g[by][1:] == g[by][:-1])
    later = by[1:][same]
    return r[later], s[later]


def _by_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among surroundings sorted by core, several cores at a time."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        doc, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
        r, s = repeated_starts(rows["bytes"].to_pylist(), rows["step"].to_numpy(), rows["n"].to_numpy(), doc, start)
        if len(r):
            yield _spans(doc[r], start[r] + s)

    for batch in batches:
        held.append(batch)
        if sum(b.column("bytes").nbytes for b in held) >= CHUNK_BYTES:
            rows = pa.Table.from_batches(held)
            cores = rows["core"].to_numpy()
            cut = int(np.searchsorted(cores, cores[-1]))
            if cut:
                yield from settle(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if held:
        yield from settle(pa.Table.from_batches(held))


def _spans(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Strings at the given starts, neighbouring ones joined."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)]))
    last = np.append(new[1:], len(doc)) - 1
    return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new]), pa.array(start[last] + LENGTH)],
                                      names=["doc_id", "start", "end"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the given surroundings by its hash."""
    for batch in batches:
        for row in batch.to_pylist():
            data, n = np.frombuffer(row["bytes"], np.uint8), row["n"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hash_strings(data, np.arange(n), LENGTH).view(np.int64)), pa.array(np.full(n, row["doc_id"])),
                 pa.array(row["start"] + np.arange(n))], names=["string", "doc_id", "start"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept, sums, spans_left = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = (text.as_py() or "").encode()
            parts, end, gone, n = [], 0, 0, 0
            for span in sorted(spans or (), key=lambda s: s["start"]):
                a, b = span["start"], min(span["end"], len(data))
                if a > end or not n:
                    parts.append(data[end:a])
                    n += 1
                    end = a
                gone += max(b - end, 0)
                end = max(end, b)
            parts.append(data[end:])
            rest = b"".join(parts)
            removed.append(gone)
            kept.append(rest)
            spans_left.append(n)
            sums.append(len(data))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sums, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans_left, pa.int64()),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _later_copies(work: Workspace, docs: DataFrame) -> DataFrame:
    """``(doc_id, hash, size)`` of texts that a document of smaller id holds as a whole."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.octet_length("text").cast("bigint").alias("size"),
                        F.unhex(F.substring(F.sha2(F.col("text").cast("binary"), 256), 1, 32)).alias("digest"))
    digests = work.save(texts.where(F.col("size") >= LENGTH), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return digests.join(work.side(firsts.select("digest", "first"), "firsts"), "digest").where("doc_id > first").select("doc_id", "hash", "size")


def remove_repeats(spark: SparkSession, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    ``kept`` holds the remaining bytes of the UTF-8 text, joined. Null texts count as empty; texts shorter
    than the string length keep all. Rows that repeat an id count as one document: none is earlier than the
    other, and what is removed from one goes from all. Other columns are ignored.
    """
    work = Workspace(spark, "repeats")

    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    named = source.where("doc_id is not null")
    whole = _later_copies(work, named)
    known = named.withColumn("hash", F.xxhash64("text")).join(
        work.side(whole.select("doc_id", "hash").distinct(), "whole"), ["doc_id", "hash"], "left_anti").select("doc_id", "text")
    repeated = work.side(known.mapInArrow(_anchors, "anchor bigint, n int").groupBy("anchor").agg(F.sum("n").alias("n"))
                         .where("n > 1").select("anchor"), "repeated")
    runs = known.mapInArrow(_runs, "anchor bigint, around bigint, doc_id bigint, start bigint, n int, at int")
    runs = work.save(runs.join(repeated, "anchor"), "runs")
    kinds = work.save(runs.groupBy("anchor", "around", "n").agg(F.min(F.struct("doc_id", "start", "at")).alias("first")), "kinds")
    copies = runs.join(kinds, ["anchor", "around", "n"]).where(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start"))
    copies = copies.select("doc_id", "start", (F.col("start") + F.col("n") + (LENGTH - 1)).alias("end"))

    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    spots = work.side(kinds.join(mixed, "anchor", "left_semi").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("first.start", "n", "first.at")).alias("runs")), "spots")
    edges = work.save(known.join(spots, "doc_id").mapInArrow(
        _edges, "core bigint, doc_id bigint, start bigint, n int, step int, bytes binary"), "edges")
    cores = work.side(edges.groupBy("core").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "cores")
    shared = edges.join(cores, "core")
    span = "doc_id bigint, start bigint, end bigint"
    sorted_ = shared.where(F.col("members") <= MOST_MEMBERS).drop("members").repartition("core").sortWithinPartitions("core")
    strings = shared.where(F.col("members") > MOST_MEMBERS).drop("members").mapInArrow(_strings, "string bigint, doc_id bigint, start bigint")
    firsts = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    late = strings.join(firsts, "string").where(F.struct("doc_id", "start") > F.col("first"))
    spans = copies.unionByName(sorted_.mapInArrow(_by_suffixes, span)).unionByName(
        late.select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))).unionByName(
        whole.select("doc_id", F.lit(0).cast("bigint").alias("start"), F.col("size").alias("end")))
    spans = work.save(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    work.drop("runs", "kinds", "edges", "repeated", "digests")
    return source.join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once earlier occurrences of its passages are removed."""
    left = remove_repeats(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
