"""Near-duplicate groups of documents by circulant MinHash, banding and exact Jaccard verification.

A document's set holds its distinct five-word shingles. Documents are linked when the Jaccard
similarity of their sets is at least the threshold, and grouped by following links.

The signature uses two permutations of a small universe: the first places every shingle, the second,
shifted circularly by k places, ranks them for coordinate k. All coordinates of a shingle are thus one
contiguous slice of the second permutation, and the signature is the minimum over those slices.

Equal sets are merged first, so large groups of copies cost one representative. In every band bucket
the representatives are compared with the bucket's first one. Only buckets that still span several
groups are then searched in blocks of bounded size, which count the common shingles of all their members
at once and hand on one chain of links for each group they join. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import Workspace
from ratelake.llm.text import NON_SPACE, find_words, hash_shingles, hash_words, mix, text_blocks
from ratelake.operators.graph import connected_components

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 5
UNIVERSE_BITS = 20
#: Most members of a bucket, and most of their shingles, that one comparison block holds on average.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1000, 500_000
#: Shingles in more sets than this are counted by a matrix product, rarer ones pair by pair.
RARE = 32

_tables: dict[str, np.ndarray] = {}


def _rank_slices() -> np.ndarray:
    """Row p: ranks of universe place p in all circular shifts of the second permutation."""
    if "ranks" not in _tables:
        size, n = 1 << UNIVERSE_BITS, BANDS * BAND_ROWS
        ranks = np.random.default_rng(7).permutation(size).astype(np.uint32)
        _tables["ranks"] = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:n - 1]]), n)
    return _tables["ranks"]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash of a non-empty set of 64-bit shingle hashes."""
    places = (mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    slices, out = _rank_slices(), None
    for at in range(0, len(places), 128):
        part = slices[places[at:at + 128]].min(axis=0)
        out = part if out is None else np.minimum(out, part)
    return out


def shingle_sets(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Per block: its rows and, for each row, the sorted distinct hashes of its word shingles."""
    for block in text_blocks(batches, text):
        words = find_words(block, NON_SPACE)
        hashes = hash_words(block.data, words.starts, words.ends)
        shingles = hash_shingles(hashes, size)
        sets = []
        for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if hi - lo >= size:
                sets.append(np.unique(shingles[lo:hi - size + 1]))
            elif hi > lo:
                sets.append(hash_shingles(hashes[lo:hi], hi - lo) ^ np.uint64(hi - lo))
            else:
                sets.append(hashes[:0])
        yield block.rows, sets


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).reshape(BANDS, BAND_ROWS)
        for rows, sets in shingle_sets(batches, "text", size):
            counts = np.array([len(s) for s in sets], dtype=np.int64)
            digests = np.zeros((len(sets), 2), dtype=np.uint64)
            bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
            for i, s in enumerate(sets):
                if len(s):
                    digests[i] = s.sum(), mix(s).sum()
                    wide = signature(s).astype(np.uint64).reshape(BANDS, BAND_ROWS)
                    bands[i] = (mix(wide + weights) * weights).sum(axis=1)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            ids = rows.column("doc_id")
            full = np.repeat(counts > 0, BANDS)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))]).astype(np.int32)),
                pa.array(bands.reshape(-1)[full].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts), pa.array(digests[:, 0].view(np.int64).copy()),
                 pa.array(digests[:, 1].view(np.int64).copy()), lists],
                names=["doc_id", "n_shingles", "d0", "d1", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(batches, "text", size):
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["id", "items"])
    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(lo, hi)`` whose full sets have at least ``percent`` hundredths of similarity."""
    a = sets.select(F.col("id").alias("lo"), F.col("items").alias("a"))
    b = sets.select(F.col("id").alias("hi"), F.col("items").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(a, "lo").join(b, "hi")
            .where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("lo", "hi"))


def near_duplicates(spark: SparkSession, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the least id reachable over links, the document's own included, and ``kept``
    marks that document. A text of fewer words than a shingle forms one shingle of all its words. Null
    texts and texts without words have no shingle and are linked with nothing. Rows that repeat an id
    each get a row. Other columns of ``docs`` are ignored.
    """
    work = Workspace(spark, "near_duplicates")
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = "doc_id bigint, n_shingles bigint, d0 bigint, d1 bigint, bands array<bigint>"
    features = work.save(source.mapInArrow(_features(shingle_words), schema), "features")
    same = ["n_shingles", "d0", "d1"]
    classes = work.save(features.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")), "classes")

    keys = work.save(
        features.join(classes.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("key")), "keys")
    shared = work.save(keys.groupBy("key").agg(F.min("id").alias("lo"), F.count(F.lit(1)).alias("members"))
                       .where("members > 1"), "shared")
    members = work.save(keys.join(shared, "key"), "members")
    work.drop("keys")
    stars = work.save(members.where("lo < id").groupBy("lo", F.col("id").alias("hi")).agg(F.max("n").alias("n")), "stars")
    involved = members.select(F.col("id").alias("doc_id")).distinct()
    sets = work.save(source.join(involved, "doc_id", "left_semi").mapInArrow(
        _sets(shingle_words), "id bigint, items array<bigint>"), "sets")
    links = work.save(_similar(stars.select("lo", "hi"), sets, percent), "links")
    nodes = members.select(F.col("id").alias("node")).distinct()
    groups = work.save(connected_components(nodes, links), "groups")

    grouped = members.join(groups.select(F.col("node").alias("id"), "component"), "id")
    more = work.save(_between_groups(grouped, sets, percent), "more")
    if not more.isEmpty():
        joined = links.unionByName(more)
        groups = work.save(connected_components(nodes, joined), "joined_groups")
    work.drop("sets", "members", "stars")
    component = groups.select(F.col("node").alias("rep"), "component")
    named = classes.join(component, "rep", "left").select(*same, F.coalesce("component", "rep").alias("component"))
    out = features.select("doc_id", *same).join(named, same, "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                      (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def _common(owner: np.ndarray, item: np.ndarray, sets: int) -> np.ndarray:
    """How many items each two of ``sets`` sets have in common, from their entries ``(owner, item)``."""
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    first = np.flatnonzero(np.diff(item, prepend=item[:1] - 1))
    sizes = np.diff(first, append=len(item))
    often = np.repeat(sizes > RARE, sizes)
    counts = np.zeros((sets, sets), dtype=np.float32)
    column = np.repeat(np.cumsum(sizes > RARE) - 1, sizes)[often]
    for at in range(0, int((sizes > RARE).sum()), 2048):
        lo, hi = np.searchsorted(column, [at, at + 2048])
        part = np.zeros((sets, 2048), dtype=np.float32)
        part[owner[often][lo:hi], column[lo:hi] - at] = 1
        counts += part @ part.T
    owner, item = owner[~often], item[~often]
    for step in range(1, min(RARE, len(item))):
        same = np.flatnonzero(item[step:] == item[:-step])
        np.add.at(counts, (owner[same], owner[same + step]), 1)
        np.add.at(counts, (owner[same + step], owner[same]), 1)
    return counts


def _joining_links(percent: int):
    """For one pair of blocks: links between different groups, as few as join the same sets."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        one_block = key[1].as_py() == key[2].as_py()
        ids, component, block = (rows.column(c).to_numpy() for c in ("id", "component", "block"))
        items = rows.column("items").combine_chunks()
        n = items.value_lengths().to_numpy().astype(np.int64)
        owner, (_, item, found) = np.repeat(np.arange(len(n)), n), np.unique(
            items.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # A set with too few shingles that any other one holds has no link.
        shared = found[item] > 1
        able = np.flatnonzero(100 * np.bincount(owner[shared], minlength=len(n)) >= percent * n)
        place = np.full(len(n), -1)
        place[able] = np.arange(len(able))
        shared &= place[owner] >= 0
        ids, component, block, n = ids[able], component[able], block[able], n[able]
        common = _common(place[owner[shared]], item[shared], len(able))
        linked = 100 * common.astype(np.int64) >= percent * (n[:, None] + n - common.astype(np.int64))
        linked &= component[:, None] != component
        if not one_block:
            linked &= block[:, None] != block
        left, out = linked.any(axis=0), []
        while left.any():
            reached = [int(left.argmax())]
            left[reached[0]] = False
            for a in reached:
                new = np.flatnonzero(linked[a] & left)
                left[new] = False
                reached.extend(new.tolist())
                out.extend((ids[a], ids[b]) for b in new)
        pairs = np.sort(np.array(out, dtype=np.int64).reshape(-1, 2), axis=1)
        return pa.table({"lo": pairs[:, 0], "hi": pairs[:, 1]})
    return run


def _between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(lo, hi)`` that join different groups of one bucket.

    A large bucket is cut into blocks, and each pair of blocks is compared on its own, so no task holds
    a whole large bucket. However many links a pair of blocks has, it returns fewer than it has members.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    split = members.groupBy("key").agg(F.min("component").alias("c0"), F.max("component").alias("c1"), blocks.alias("blocks"))
    placed = members.join(split.where("c0 < c1").select("key", "blocks"), "key").select("key", "blocks", "id", "component").distinct()
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    fan = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    fan = fan.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    own = sets.join(placed.select("id").distinct(), "id", "left_semi").distinct()
    # A fixed number of partitions: by their bytes, the buckets would be merged into few long tasks.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (fan.join(own, "id").select("key", "i", "j", "block", "id", "component", "items").repartition(tasks, "key", "i", "j")
            .groupBy("key", "i", "j").applyInArrow(_joining_links(percent), "lo bigint, hi bigint"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"))
