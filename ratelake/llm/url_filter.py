"""URL filter: rules and a list of blocked sites, looked up behind a blocked Bloom filter.

Entries are canonical URLs: a host in lower case and the beginning of a path. An entry fits its host and
all subdomains. Every host suffix and path beginning of a page that could equal an entry is first tested
in a Bloom filter whose keys each touch one block of four 64-bit words, one bit in each. Possible hits go
on to an exact hash join with the entries, which removes false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import Workspace
from ratelake.session import path_exists

#: (host, beginning of the path, verdict); the longest that fits a page decides.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Table of ``(host, path)`` beside the pages that lists the sites to block where no rule decides.
BLOCKED_TABLE = "blocked_sites"
#: Sites to block without such a table: advertising, spam, gambling and adult sites.
BLOCKED_SITES = [*[(f"{name}.example.{zone}", "/") for name in ("ads-track", "spam-farm", "casino-win", "adult-x") for zone in ("com", "net", "org")],
                 ("doubleclick.net", "/"), ("adservice.google.com", "/")]
ENTRIES_PER_BLOCK = 16
BLOCK_WORDS = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.substring(rest, F.length(host) + 1, F.length(rest)))


def _place(key: Column, part: int, places: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(part)), F.lit(places))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """``(block, w1..w4)`` of all ``key`` values: the blocks in use and their four words."""
    placed = keys.select(_place(F.col("key"), 0, blocks).alias("block"), *[_bit(F.col("key"), k).alias(f"b{k}") for k in _WORDS])
    return placed.groupBy("block").agg(*[F.bit_or(f"b{k}").alias(f"w{k}") for k in _WORDS])


_WORDS = range(1, BLOCK_WORDS + 1)


def _bit(key: Column, word: int) -> Column:
    """The bit that a key sets in one word of its block."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _place(key, word, 64).cast("int"))


def filter_urls(spark: SparkSession, pages: DataFrame, entries: DataFrame, *, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    ``entries`` has ``(host, path, verdict, listed)``: rules, and listed sites that only count where no rule
    fits. ``rule`` is the deciding rule or null. Pages that nothing fits are allowed. Among entries of equal
    length the last in alphabetical order decides. Null URLs and those without ``://`` have an empty host and path. Repeated
    rows each get a row; other columns are ignored.
    """
    work = Workspace(spark, "url_filter")

    known = work.side(entries.select(F.concat("host", "path").alias("key"), "verdict", "listed", F.length("path").alias("path_length"))
                      .groupBy("key", "listed").agg(F.max("verdict").alias("verdict"), F.max("path_length").alias("path_length")), "entries")
    lengths = [r[0] for r in known.select("path_length").distinct().collect()]
    blocks = 1 + known.count() // ENTRIES_PER_BLOCK
    bloom = work.side(bloom_filter(known, blocks), "bloom")

    host, path = host_and_path(F.col(url))
    sites = pages.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    sites = work.save(sites, "pages")
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    openings = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>"), lambda p: p.isNotNull())
    keys = sites.select("row", openings.alias("openings"), F.explode(suffixes).alias("suffix")).select(
        "row", "suffix", F.explode("openings").alias("opening")).select("row", F.concat("suffix", "opening").alias("key"))
    possible = keys.withColumn("block", _place(F.col("key"), 0, blocks)).join(bloom, "block")
    for k in _WORDS:
        possible = possible.where(F.col(f"w{k}").bitwiseAND(_bit(F.col("key"), k)) != 0)
    fitting = possible.select("row", "key").join(known, "key")
    best = fitting.groupBy("row").agg(F.max(F.struct(~F.col("listed"), F.length("key"), "key", "verdict", "listed")).alias("e"))
    return sites.join(best, "row", "left").select(
        "page_id", "host", "path", F.when(~F.col("e.listed"), F.col("e.key")).alias("rule"),
        F.coalesce("e.verdict", F.lit("allow")).alias("verdict"))


def blocked_sites(spark: SparkSession, root: str) -> DataFrame:
    """The listed sites ``(host, path)``: those of the table ``blocked_sites``, or the default ones without it.

    Hosts are put in lower case; a null path means the whole site, and rows without a host are left out.
    """
    if path_exists(spark, f"{root}/{BLOCKED_TABLE}.parquet"):
        listed = spark.read.parquet(f"{root}/{BLOCKED_TABLE}.parquet")
        return listed.where("host is not null").select(F.lower("host").alias("host"), F.coalesce("path", F.lit("/")).alias("path"))
    return spark.createDataFrame(BLOCKED_SITES, "host string, path string")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page, by the default rules and the listed sites."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string").withColumn("listed", F.lit(False))
    listed = blocked_sites(spark, root).select("host", "path", F.lit("block").alias("verdict"), F.lit(True).alias("listed"))
    return filter_urls(spark, spark.read.parquet(f"{root}/pages.parquet"), rules.unionByName(listed))
