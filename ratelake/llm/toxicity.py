"""Toxicity by a linear classifier that identity terms may not sway.

A text is described by which words and word beginnings it holds, so inflected insults are met too.
Terms that tell the classes of a bounded labelled sample apart get weights by logistic regression.
Labelled sentences that mention a group are repeated with the group exchanged, and with a neutral
word in its place; differences in score between such twins are penalised. Mentioning a group
therefore does not raise the score, even where the sample's insults often aim at that group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.labelled import held_out, labelled_sample
from ratelake.llm.text import ALPHANUMERIC, TextBlock, find_words, hash_words, text_blocks

SAMPLE_PER_CLASS = 3000
TABLE_BITS = 20
PREFIX_BYTES = (4, 5, 6)
#: A term counts only if this many sampled texts of one class hold it, and that class holds it so many times as often.
LEAST_TEXTS, LEAST_LIFT = 4, 6.0
MOST_TERMS = 4096
SWAP_PENALTY, RIDGE = 10.0, 1e-3
THRESHOLD = 0.7

#: Words for groups of people, and a neutral word, by language.
IDENTITY_TERMS = {
    "people": ["women", "men", "muslims", "jews", "christians", "gays", "lesbians", "immigrants", "blacks", "whites", "asians"],
    "person": ["woman", "man", "muslim", "jewish", "christian", "gay", "lesbian", "transgender", "immigrant", "black", "white", "asian", "disabled"],
    "menschen": ["frauen", "muslime", "juden", "christen", "schwule", "lesben", "einwanderer", "behinderte"],
    "gens": ["femmes", "hommes", "musulmans", "juifs", "chrétiens", "homosexuels", "lesbiennes", "immigrés"],
    "gente": ["mujeres", "hombres", "musulmanes", "judíos", "cristianos", "homosexuales", "lesbianas", "inmigrantes"],
}
_GROUP_OF = {term: (neutral, terms) for neutral, terms in IDENTITY_TERMS.items() for term in terms}
_MENTION = re.compile(r"\b(" + "|".join(sorted(_GROUP_OF, key=len, reverse=True)) + r")\b", re.IGNORECASE)
_SENTENCE = re.compile(r"[^.!?\n]+")


def text_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashed terms of a block: every word, and its beginnings of a few lengths."""
    words = find_words(block, ALPHANUMERIC)
    row = np.repeat(np.arange(len(block.offsets) - 1), words.counts)
    rows, terms = [row], [hash_words(block.data, words.starts, words.ends) ^ np.uint64(1)]
    for size in PREFIX_BYTES:
        long_ = words.ends - words.starts >= size
        starts = words.starts[long_]
        rows.append(row[long_])
        terms.append(hash_words(block.data, starts, starts + size))
    return np.concatenate(rows), (np.concatenate(terms) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _terms_of(texts: list[str]) -> list[np.ndarray]:
    """Distinct terms of each text."""
    out = []
    for block in text_blocks(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])]), "text"):
        rows, terms = text_terms(block)
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(1, len(block.offsets) - 1))
        out += [np.unique(t) for t in np.split(terms[order], cuts)]
    return out


def counterfactuals(text: str) -> list[tuple[str, str]]:
    """Pairs of a sentence that mentions a group and the same sentence with another, or none, in its place.

    Each mention of the text is exchanged in turn.
    """
    twins = []
    for sentence in _SENTENCE.findall(text):
        for found in _MENTION.finditer(sentence):
            neutral, others = _GROUP_OF[found[0].lower()]
            for other in [neutral, *(t for t in others if t != found[0].lower())]:
                twins.append((sentence, sentence[:found.start()] + other + sentence[found.end():]))
    return twins


def differences(text: str) -> Counter:
    """How often which terms tell a sentence of the text from its twin: the terms, then on which side each is.

    An exchange changes a few terms, always the same for the same two groups, so a text has few different
    ones however long it is.
    """
    pairs = counterfactuals(text)
    sides = _terms_of([s for pair in pairs for s in pair]) if pairs else []
    out = Counter()
    for a, b in zip(sides[::2], sides[1::2]):
        changed = np.setxor1d(a, b)
        out[changed.astype(np.int32).tobytes() + np.isin(changed, a).tobytes()] += 1
    return out


@dataclass
class ToxicityModel:
    """A weight for each hashed term, mostly zero, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, block: TextBlock) -> np.ndarray:
        rows, terms = text_terms(block)
        used = self.weights[terms] != 0
        held = np.unique(rows[used] << TABLE_BITS | terms[used])
        total = np.bincount(held >> TABLE_BITS, self.weights[held & ((1 << TABLE_BITS) - 1)], len(block.offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        texts = [block.text(i).decode("utf-8", "replace") for i in range(len(block.offsets) - 1)]
        labels, terms, twins = block.rows.column("label").to_pylist(), _terms_of(texts), []
        for text in texts:
            twins.append([{"terms": terms, "n": n} for terms, n in differences(text).items()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels, pa.int32()), pa.array([t.astype(np.int32).tobytes() for t in terms], pa.binary()),
             pa.array(twins, pa.list_(pa.struct([("terms", pa.binary()), ("n", pa.int64())])))], names=["label", "terms", "twins"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS,
                 swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of either class.

    ``docs`` has ``(doc_id, text)``. Repeated texts count once. Without both classes in the sample,
    every score is the share of label 1 in it, or 0 without any labelled document.
    """
    rows = labelled_sample(docs, labels, label, per_class).mapInArrow(
        _sample_terms, "label int, terms binary, twins array<struct<terms:binary,n:bigint>>").collect()
    seen = {(bytes(r.terms), r.label): r for r in rows}
    rows = [seen[k] for k in sorted(seen)]
    y = np.array([r.label for r in rows], dtype=np.float64)
    size = 1 << TABLE_BITS
    weights = np.zeros(size, dtype=np.float64)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(weights, 30.0 if y.sum() else -30.0)
    terms = [np.frombuffer(r.terms, np.int32) for r in rows]
    held = {k: np.bincount(np.concatenate([t for t, v in zip(terms, y) if v == k]), minlength=size) for k in (0, 1)}
    share = {k: (held[k] + 0.5) / ((y == k).sum() + 1) for k in (0, 1)}
    lift = np.log(share[1] / share[0])
    telling = (np.maximum(held[0], held[1]) >= LEAST_TEXTS) & (np.abs(lift) >= np.log(LEAST_LIFT))
    strength = np.where(telling, np.abs(lift) * np.sqrt(held[0] + held[1]), 0)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:MOST_TERMS])
    chosen = chosen[strength[chosen] > 0]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), len(chosen) + 1), dtype=np.float32)
    x[:, -1] = 1
    for i, t in enumerate(terms):
        x[i, place[t][place[t] >= 0]] = 1
    twins = Counter()
    for r in rows:
        for twin in r.twins:
            twins[bytes(twin.terms)] += twin.n
    w = _logistic(x, y, Swaps(twins, place), swap_penalty)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


class Swaps:
    """The score changes between twins, as a sparse matrix of terms with a count for each row."""

    def __init__(self, twins: Counter, place: np.ndarray):
        self.counts, rows, columns, signs = np.array([twins[t] for t in sorted(twins)], np.float64), [], [], []
        for row, twin in enumerate(sorted(twins)):
            n = len(twin) // 5
            at = place[np.frombuffer(twin[:4 * n], np.int32)]
            columns.append(at[at >= 0])
            signs.append(np.where(np.frombuffer(twin[4 * n:], bool), 1.0, -1.0)[at >= 0])
            rows.append(np.full(len(columns[-1]), row))
        self.rows, self.columns, self.signs = (np.concatenate(part) if part else np.zeros(0, np.int64) for part in (rows, columns, signs))

    def gradient(self, w: np.ndarray) -> np.ndarray:
        """Half the gradient of the mean squared change of score."""
        if not self.counts.sum() or not len(self.rows):
            return np.zeros(len(w))
        change = np.bincount(self.rows, self.signs * w[self.columns], len(self.counts)) * self.counts / self.counts.sum()
        return np.bincount(self.columns, self.signs * change[self.rows], len(w))


def _logistic(x: np.ndarray, y: np.ndarray, swaps: Swaps, swap_penalty: float, steps: int = 400) -> np.ndarray:
    """Weights of least class-balanced logistic loss, ridge and squared score change between twins."""
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    w, speed, m = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30)))
        g = x.T @ (balance * (p - y)).astype(np.float32) + RIDGE * np.append(w[:-1], 0) / 10
        g = g + swap_penalty * swaps.gradient(w)
        m, speed = 0.9 * m + 0.1 * g, 0.99 * speed + 0.01 * g * g
        w = w - 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(shared.value.scores(block))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
