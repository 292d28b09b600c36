"""Preparation of a training corpus: from all documents to packed token sequences.

Each stage takes what its predecessor kept, written to the shared folder and read back, so a lost
executor or a restart repeats one stage at most. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.decontamination import contaminated, find_benchmark_passages
from ratelake.llm.labelled import held_out
from ratelake.llm.near_duplicates import near_duplicates
from ratelake.llm.packing import pack_documents
from ratelake.llm.personal_data import fit_personal_data, redact_personal_data
from ratelake.llm.quality import fit_quality, keep_quality
from ratelake.llm.tables import Workspace


#: Names a row within a stage: ids may repeat or be null, and rows that agree in id and text are the same document.
ROW = "_pipeline_row"


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def _without(spark: SparkSession, docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows named in ``doc_id`` of ``rejected``."""
    names = Workspace(spark, "rejected").side(rejected.select(F.col("doc_id").alias(ROW)).distinct(), "rows")
    return docs.join(names, ROW, "left_anti")


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that nearest-neighbour voting finds good, learnt from the labelled ones.

    Null texts are judged like empty ones; repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return keep_quality(docs, fit_quality(docs, labels))


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Of rows that agree in id and text one stays. Documents with the same id but other texts are judged each
    by its own text. Null texts and texts without words resemble nothing and stay.
    """
    docs = _named(docs)
    judged = Workspace(spark, "judged").save(near_duplicates(spark, docs, doc_id=ROW).select("doc_id", "kept"), "rows")
    kept = _without(spark, docs, judged.where(~F.col("kept")))
    repeated = Workspace(spark, "repeated").side(judged.groupBy(F.col("doc_id").alias(ROW)).count().where("count > 1").select(ROW), "rows")
    single = kept.join(repeated, ROW, "left_anti")
    return single.unionByName(kept.join(repeated, ROW, "left_semi").dropDuplicates([ROW])).drop(ROW)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark.

    Null and empty texts stay. Each row is judged by its own text, whatever its id.
    """
    docs, items = _named(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(spark, docs, find_benchmark_passages(spark, docs, items, doc_id=ROW).where(contaminated())).drop(ROW)


def redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind.

    Null and empty texts stay as they are; repeated rows are each redacted.
    """
    redacted = redact_personal_data(docs, fit_personal_data(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of at most 4096 tokens.

    Null and empty texts are packed as an end mark alone; repeated rows are each packed.
    """
    return pack_documents(spark, docs)


STAGES = [
    ("quality_filter", quality_filter),
    ("near_deduplication", near_deduplication),
    ("decontamination", decontamination),
    ("redaction", redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the documents table on."""
    work = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
