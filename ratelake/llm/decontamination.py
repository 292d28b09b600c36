"""Benchmark passages in documents, found by a prefix-filtered set join.

An item's windows are its runs of a few consecutive words. A document that contains a window holds all
of its words, so also its rarest one: joining the documents' words with one word per window loses
nothing. Rarity is counted over all documents, which leaves few chance hits. Where such a word occurs,
its place in the window fixes where the window would have to begin, and the exact words around it decide
at once. What is gathered for a document is thus only what really stands in it.

Words keep their case until a hit is verified: the join compares them in lower case, which can only find
too much, and only A-Z are folded when the words are compared exactly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import Workspace

WINDOW_WORDS = 13
#: What separates words: ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _folded(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """``(window, size, items)``: every distinct window, its words joined by spaces, and the items it stands in.

    An item of fewer words is one window; an item without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item"), _words("text").alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - window_words + 1, F.lit(1))
    windows = words.select("item", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("w", i, window_words))).alias("w"))
    return (windows.select("item", F.size("w").alias("size"), _folded(F.concat_ws(" ", "w")).alias("window"))
            .groupBy("window", "size").agg(F.collect_set("item").alias("items")))


def find_benchmark_passages(spark: SparkSession, docs: DataFrame, items: DataFrame, *, window_words: int = WINDOW_WORDS,
                            doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every document.

    ``n_hit`` counts the words inside occurrences of windows, ``items`` lists the ids found, sorted. Null
    texts have no words. Null item ids are left out of ``items``, but their windows count. Repeated rows of
    ``docs`` each get a row; other columns are ignored.
    """
    work = Workspace(spark, "decontamination")

    windows = work.save(benchmark_windows(items, window_words), "windows")
    words = work.side(windows.select(F.explode(F.split("window", " ")).alias("w")).select(F.lower("w").alias("word")).distinct(), "words")
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), _words(F.col(text)).alias("words"),
                         F.xxhash64(F.col(text)).alias("name"), F.sha2(F.col(text), 256).alias("digest"))

    spoken = source.select(F.explode("words").alias("w")).select(F.lower("w").alias("word"))
    counts = spoken.join(words, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    placed = windows.select("window", "size", "items", F.posexplode(F.split("window", " ")).alias("at", "w")).withColumn("word", F.lower("w"))
    rarest = placed.join(counts, "word", "left").groupBy("window", "size").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")).alias("r"), F.first("items").alias("items"))
    prefixes = work.side(rarest.select("r.word", "r.at", "size", "window", "items"), "prefixes")
    rare = work.side(prefixes.select("word").distinct(), "rare")

    # Only places of rare words are gathered, not the windows to try there, which may be many. Then the words
    # around each place meet the windows. Documents are named by their text, so copies share what is found.
    tokens = source.select("name", F.posexplode("words").alias("pos", "w")).select("name", "pos", F.lower("w").alias("word"))
    near = work.side(tokens.join(rare, "word", "left_semi").groupBy("name").agg(F.collect_set("pos").alias("places")), "near")

    def surroundings(pos: Column) -> Column:
        ahead = F.least(pos, F.lit(window_words - 1))
        return F.struct(pos.alias("pos"), ahead.alias("ahead"), F.slice("words", pos - ahead + 1, ahead + window_words).alias("around"))

    around = source.join(near, "name").select("digest", F.explode(F.transform("places", surroundings)).alias("p")).select("digest", "p.*")
    around = around.withColumn("word", F.lower(F.get("around", F.col("ahead"))))
    skipped, start = F.col("ahead") - F.col("at"), F.col("pos") - F.col("at")
    standing = _folded(F.concat_ws(" ", F.slice("around", F.greatest(skipped, F.lit(0)) + 1, F.col("size")))) == F.col("window")
    places = around.join(prefixes, "word").where((skipped >= 0) & standing).select(
        "digest", F.struct(start.alias("start"), (start + F.col("size")).alias("end")).alias("place"), "items")

    covered = F.aggregate(F.array_sort("places"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")), lambda a: a["n"])
    found = places.groupBy("digest").agg(F.collect_set("place").alias("places"), F.collect_set("items").alias("items")).select(
        "digest", covered.cast("bigint").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    sized = source.select("doc_id", "digest", F.coalesce(F.size("words"), F.lit(0)).cast("bigint").alias("n_words"))
    return sized.join(work.side(found, "found"), "digest", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words stand in benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document of the documents table."""
    found = find_benchmark_passages(spark, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated().alias("contaminated"))
