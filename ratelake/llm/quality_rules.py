"""Quality rules: fixed limits, and robust outliers among documents of one language and source.

Each document's statistics are turned into a vector. Per language and source, the minimum covariance
determinant gives a location and a covariance that up to a quarter of odd documents can't distort:
starting from medians and median deviations, the closest three quarters of the documents are chosen and
their mean and covariance taken, again and again. Documents too far away by Mahalanobis distance are
rejected. Sources with few documents are judged together, and languages with few by the estimates of all
languages; as these differ in the length of words, it counts relative to the language's median. All steps
are aggregations over the small table of statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import Workspace

WHITE_SPACE = r"[ \t-\r]+"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Share of a group's documents that the estimates rest on, and rounds of choosing them.
CORE_SHARE, ROUNDS = 0.75, 4
#: Sources with fewer documents of a language are judged together, and groups that stay smaller by the whole table.
LEAST_GROUP = 100
#: The median and the one-in-a-million quantile of the squared distance in four dimensions if all documents
#: followed one normal distribution. Distances are scaled to that median, which lies among the core documents.
MEDIAN_DISTANCE, FAR_DISTANCE = 3.357, 33.38
FEATURES = ["f1", "f2", "f3", "f4"]
#: A deviation that never matters: most clean documents have no symbol or repeated line at all, and a plain
#: covariance would make a single one infinitely far.
LEAST_DEVIATION = 0.05


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _repeated_words(words: Column, n: Column) -> Column:
    """Words inside three-word windows that the text holds more than once.

    A window is a number that joins its hash (a multiple of ``n``) and its place; sorted, equal windows
    are neighbours.
    """
    def window(word: Column, i: Column) -> Column:
        h = F.shiftrightunsigned(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), 2)
        return h - h % n + i

    return F.sort_array(F.filter(F.transform(words, window), lambda w: w % n < n - 2))


def _covered(places: Column) -> Column:
    """Words covered by windows of three that begin at the given places, in ascending order."""
    state = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(places, state, lambda a, p: F.struct(
        (p + 3).alias("end"), (a["n"] + F.least(p + 3 - a["end"], F.lit(3))).alias("n")), lambda a: a["n"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by its counts of words, characters, symbols, and repeated lines and words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    counted = docs.withColumns({"words": _words(text), "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"),
                                "lines": lines}).drop("text")
    n = F.size("words").cast("bigint")
    counted = counted.withColumns({
        "n_words": n, "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
        "windows": _repeated_words(F.col("words"), n)}).drop("words", "lines")

    def again(w: Column, i: Column) -> Column:
        before, after = F.get("windows", i - 1), F.get("windows", i + 1)
        same = F.col("n_words")
        return F.coalesce(w - w % same == before - before % same, F.lit(False)) | F.coalesce(w - w % same == after - after % same, F.lit(False))

    places = F.sort_array(F.transform(F.filter("windows", again), lambda w: w % F.col("n_words")))
    return counted.withColumn("n_repeat_words", _covered(places)).drop("windows")


def _vector() -> dict[str, Column]:
    """Mean word length, and shares of symbols, repeated words and repeated lines, damped for short texts."""
    n = F.col("n_words") + 20
    return {"f1": F.log((F.col("word_chars") + 100) / n), "f2": F.sqrt(F.col("n_symbols") / n),
            "f3": F.col("n_repeat_words") / n, "f4": F.sqrt(F.col("n_dup_lines") / n)}


def _factor(group: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l11..l44`` of each group's covariance ``c11..c44`` plus the least deviation."""
    size = range(1, len(FEATURES) + 1)
    for i in size:
        for j in range(1, i + 1):
            rest = F.col(f"c{j}{i}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(1, j)), F.lit(0.0))
            group = group.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_DEVIATION ** 2) if i == j else rest / F.col(f"l{j}{j}"))
    return group


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution."""
    parts: list[Column] = []
    for i, f in enumerate(FEATURES, 1):
        rest = F.col(f) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * parts[k - 1] for k in range(1, i)), F.lit(0.0))
        parts.append(rest / F.col(f"l{i}{i}"))
    return sum((p * p for p in parts), F.lit(0.0))


def robust_distances(work: Workspace, stats: DataFrame, group: list[str]) -> DataFrame:
    """``stats`` with ``distance``: squared, and scaled down where a group's median exceeds a normal one's.

    ``stats`` has the vector ``f1..f4`` and group columns without nulls.
    """
    keep = [*group, *[f"m{i}" for i in range(1, 5)], *[f"l{i}{j}" for i in range(1, 5) for j in range(1, i + 1)]]
    middle = work.side(stats.groupBy(*group).agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"m{i}") for i, f in enumerate(FEATURES, 1)]), "middle")
    spread = stats.join(middle, group).groupBy(*group).agg(
        *[F.first(f"m{i}").alias(f"m{i}") for i in range(1, 5)],
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"m{i}")), 0.5, 1000).alias(f"s{i}") for i, f in enumerate(FEATURES, 1)])
    diagonal = {f"c{i}{j}": (F.col(f"s{i}") * F.col(f"s{i}") * 2.198 if i == j else F.lit(0.0)) for i in range(1, 5) for j in range(i, 5)}
    model = work.side(_factor(spread.withColumns(diagonal)).select(*keep), "start")
    for step in range(ROUNDS):
        near = stats.join(model, group).withColumn("distance", _distance())
        limit = work.side(near.groupBy(*group).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), f"limit{step}")
        core = near.join(limit, group).where("distance <= limit")
        moments = core.groupBy(*group).agg(
            *[F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES, 1)],
            *[F.covar_pop(FEATURES[i - 1], FEATURES[j - 1]).alias(f"c{i}{j}") for i in range(1, 5) for j in range(i, 5)])
        model = work.side(_factor(moments).select(*keep), f"round{step}")
    far = stats.join(model, group).withColumn("distance", _distance())
    scale = work.side(far.groupBy(*group).agg((F.percentile_approx("distance", 0.5, 1000) / MEDIAN_DISTANCE).alias("scale")), "scale")
    return far.join(scale, group).withColumn("distance", F.col("distance") / F.greatest("scale", F.lit(1.0))).drop(*keep[len(group):], "scale")


def _cohorts(work: Workspace, good: DataFrame) -> DataFrame:
    """Per language and source, the cohorts that its documents count in, and whether each is the one that judges them.

    ``usual`` is the language's median of ``f1``. The cohort of all documents only exists if it judges any.
    """
    usual = good.groupBy("lang").agg(F.percentile_approx("f1", 0.5, 1000).alias("usual"))
    groups = good.groupBy("lang", "source").count().withColumn(
        "cohort", F.when(F.col("count") >= LEAST_GROUP, F.col("source")).otherwise("other"))
    sizes = groups.groupBy("lang", "cohort").agg(F.sum("count").alias("members"))
    large = F.col("members") >= LEAST_GROUP
    own = F.struct(F.col("lang").alias("cohort_lang"), "cohort", F.lit(True).alias("judges"))
    everyone = F.struct(F.lit("all").alias("cohort_lang"), F.lit("all").alias("cohort"), (~large).alias("judges"))
    groups = groups.join(sizes, ["lang", "cohort"]).join(usual, "lang")
    groups = work.side(groups.select("lang", "source", "usual", F.inline(F.when(large, F.array(own, everyone)).otherwise(F.array(everyone)))), "groups")
    return groups.where("judges") if groups.where("judges and cohort_lang = 'all'").isEmpty() else groups


def judge_documents(spark: SparkSession, docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, the counts of ``text_statistics``, ``base_failed`` (too short or too repetitive),
    ``distance`` (null where ``base_failed``) and ``kept``. Null texts have no words. Null languages and sources
    form groups of their own. Repeated rows each get a row; other columns are ignored.
    """
    work = Workspace(spark, "quality_rules")
    known = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"),
                        F.coalesce(F.concat(F.lit("="), F.col(lang)), F.lit("")).alias("lang"),
                        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source"))
    stats = work.save(text_statistics(known), "statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    good = stats.where("not base_failed").withColumns(_vector())
    members = good.join(_cohorts(work, good), ["lang", "source"]).withColumn("f1", F.col("f1") - F.col("usual"))
    judged = robust_distances(work, work.save(members, "vectors"), ["cohort_lang", "cohort"]).where("judges")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rest = stats.where("base_failed").select(*columns)
    out = judged.select(*columns, "distance").unionByName(rest.withColumn("distance", F.lit(None).cast("double")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR_DISTANCE))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document of the documents table, and whether it is kept."""
    return judge_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))
