"""Personal data in documents: exact patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The random field then labels every
token that holds a digit, an at sign or an assigned value (``name: value``, ``name=value``), or equals such
a value elsewhere in the document, as secrets may consist of letters only. Its nodes are tied to
their neighbours in the text and, over any distance, to the previous token that is equal or alike, so
that evidence for one occurrence carries over to all others in the document. Labels are inferred by
loopy message passing over all documents of a block at once.

Training is piecewise, on a bounded sample that the patterns and telling contexts of secrets label: a
logistic model for single tokens, and log ratios of how often tied tokens share labels.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import share_package
from ratelake.llm.text import text_blocks

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["none", *KINDS, "secret"]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Contexts whose value is a secret, wherever it stands in the document.
_SECRET = re.compile(r"(?i:password|passwd|api[_-]?key|(secret|token))\s{0,3}([:=]\s{0,3}[\"']?)([^\s\"']{8,200})|\b(AKIA[0-9A-Z]{16})\b")
_TOKEN = re.compile(r"\S+")
_TELLING = re.compile(r"[0-9@]|[:=][\"']?\w|AKIA")
_ASSIGNED = re.compile(r"[:=]+\s*([^\s:=]+)")

_TELLING_BYTES = np.isin(np.arange(256), list(b"0123456789@:="))

#: Documents expected in the training sample, and most nodes that one of them adds.
SAMPLE_DOCUMENTS, SAMPLE_NODES = 20_000, 200
FEATURES = 512
ROUNDS = 8
CERTAIN = 0.9


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the exact patterns, by kind and place, in code points."""
    out = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    out += [("ip", *m.span()) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    """Places of values whose context says that they are secrets.

    A plain word after "secret:" or "token:" is prose, as in a list of ingredients.
    """
    for m in _SECRET.finditer(text):
        if not (m[1] and m[2].rstrip() == ":" and m[3].strip(string.punctuation).isalpha()):
            yield m.span(3 if m[3] else 4)


@dataclass
class Graph:
    """Tokens of many documents as nodes, and the ties between them."""

    spans: list[tuple[int, int, int]] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    seeds: list[int] = field(default_factory=list)
    near: list[tuple[int, int]] = field(default_factory=list)
    alike: list[tuple[int, int]] = field(default_factory=list)
    bare: list[list[int]] = field(default_factory=list)

    def add(self, row: int, text: str, known: list[tuple[str, int, int]], most: int | None = None) -> None:
        """Add one document's nodes; ``known`` spans and secrets give their tokens a seed label.

        ``bare`` describes secrets without their context: training counts these as harmless, so that a
        checksum or an order number is no secret by its looks alone.
        """
        secrets = [("secret", *span) for span in _secrets(text)]
        marks = sorted((a, b, LABELS.index(kind)) for kind, a, b in known + secrets)
        secret = {text[a:b].strip(string.punctuation) for _, a, b in secrets} - {""}
        seen: dict[str, int] = {}
        previous, last, at, before = "", None, 0, len(self.spans)
        values = {v.strip(string.punctuation) for v in _ASSIGNED.findall(text)} - {""}
        for n, m in enumerate(_TOKEN.finditer(text)):
            word = m[0]
            if _TELLING.search(word) or (values and word.strip(string.punctuation) in values):
                lo, hi = m.span()
                while hi > lo + 1 and not text[hi - 1].isalnum():
                    hi -= 1
                while lo < hi - 1 and not (text[lo].isalnum() or text[lo] in "+("):
                    lo += 1
                while at < len(marks) and marks[at][1] <= lo:
                    at += 1
                node, core = len(self.spans), text[lo:min(hi, lo + 64)]
                self.spans.append((row, lo, hi))
                self.features.append(_describe(core, hi - lo, previous))
                repeated = LABELS.index("secret") if word.strip(string.punctuation) in secret else 0
                self.seeds.append(marks[at][2] if at < len(marks) and marks[at][0] < hi else repeated)
                if self.seeds[-1] == LABELS.index("secret"):
                    self.bare.append(_describe(core[assigned.start(1):] if (assigned := _ASSIGNED.search(core)) else core, hi - lo, ""))
                if last is not None and n - last[1] <= 1:
                    self.near.append((last[0], node))
                for key in (core.lower(), "~" + _shape(core) + core[:4].lower()):
                    if key in seen:
                        self.alike.append((seen[key], node))
                        break
                seen[core.lower()] = seen["~" + _shape(core) + core[:4].lower()] = node
                if assigned := _ASSIGNED.search(core):
                    seen[assigned[1].strip(string.punctuation).lower()] = node
                last = (node, n)
                if most and node + 1 - before >= most:
                    break
            previous = word

    def ties(self) -> list[np.ndarray]:
        return [np.array(t, dtype=np.int64).reshape(-1, 2) for t in (self.near, self.alike)]


def _shape(word: str) -> str:
    return re.sub(r"(.)\1+", r"\1", re.sub("[A-Z]", "A", re.sub("[^\\W\\d_A-Z]", "a", re.sub("[0-9]", "9", word))))


def _describe(word: str, length: int, previous: str) -> list[int]:
    """Hashed features of a token: shape, length, make-up, first letters and the token before it."""
    digits = sum(c.isdigit() for c in word)
    parts = [f"s{_shape(word)[:12]}", f"l{min(length, 40)}", f"d{10 * digits // len(word)}", f"n{min(digits, 20)}", f"b{word[:4]}",
             f"p{previous.lower()[-8:]}", f"q{previous[-1:]}", "@" if "@" in word else "-",
             f"k{re.split('[:=]', word)[0].lower()[:12]}" if re.search("[:=]", word) else "-",
             f"x{len(word) >= 12 and digits not in (0, len(word))}"]
    return [zlib.crc32(f"{k}{p}".encode()) % FEATURES for k, p in enumerate(parts)]


@dataclass
class FieldModel:
    """Log potentials of the random field: token features, neighbours, and tokens alike."""

    tokens: np.ndarray
    bias: np.ndarray
    ties: list[np.ndarray]

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Probability of each label at each node after rounds of message passing."""
        unary = self.tokens[np.array(graph.features)].sum(axis=1) + self.bias
        seeds = np.array(graph.seeds)
        unary[seeds > 0] -= 12
        unary[seeds > 0, seeds[seeds > 0]] += 24
        pairs = graph.ties()
        source = np.concatenate([np.concatenate([p[:, 0], p[:, 1]]) for p in pairs])
        target = np.concatenate([np.concatenate([p[:, 1], p[:, 0]]) for p in pairs])
        potential = np.concatenate([np.concatenate([np.broadcast_to(t, (len(p), *t.shape)), np.broadcast_to(t.T, (len(p), *t.shape))])
                                    for p, t in zip(pairs, self.ties)])
        sizes = [len(p) for p in pairs]
        starts = np.cumsum([0] + [2 * s for s in sizes])
        back = np.concatenate([np.concatenate([np.arange(s, 2 * s), np.arange(s)]) + a for s, a in zip(sizes, starts)]).astype(np.int64)
        messages = np.zeros((len(source), len(LABELS)))
        total = unary
        for _ in range(ROUNDS if len(source) else 0):
            out = (total[source] - messages[back])[:, :, None] + potential
            top = out.max(axis=1)
            new = top + np.log(np.exp(out - top[:, None, :]).sum(axis=1))
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
            total = unary + np.stack([np.bincount(target, messages[:, k], len(unary)) for k in range(len(LABELS))], axis=1)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def _texts_with_data(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, str]]]]:
    """Blocks of rows, and the number and text of those with a digit, an at sign or an assignment."""
    for block in text_blocks(batches, "text"):
        telling = np.concatenate([[0], np.cumsum(_TELLING_BYTES[block.data])])
        rows = np.flatnonzero((telling[block.offsets[1:]] > telling[block.offsets[:-1]]) | (b"AKIA" in block.data.tobytes()))
        yield block.rows, [(i, block.text(i).decode("utf-8", "replace")) for i in rows.tolist()]


def _sample_graph(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, text in (t for _, texts in _texts_with_data(batches) for t in texts):
            graph = Graph()
            graph.add(row, text, pattern_spans(text), most)
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.array(x, dtype=np.int32).tobytes()], pa.binary())
                 for x in (graph.features, graph.seeds, graph.near, graph.alike, graph.bare)], names=["features", "seeds", "near", "alike", "bare"])
    return run


def fit_personal_data(docs: DataFrame, *, sample_documents: int = SAMPLE_DOCUMENTS, sample_nodes: int = SAMPLE_NODES) -> FieldModel:
    """Learn the potentials from about ``sample_documents`` documents, chosen by a hash of id and text.

    Each adds its first ``sample_nodes`` nodes at most; the patterns label them.
    """
    share_package(docs.sparkSession)
    n = docs.count()
    share = min(1.0, sample_documents / max(n, 1))
    picked = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(1_000_000 * share)).select("text")
    rows = picked.mapInArrow(_sample_graph(sample_nodes), "features binary, seeds binary, near binary, alike binary, bare binary").collect()
    features, labels = [np.zeros((0, 10), np.int32)], [np.zeros(0, np.int32)]
    joint = [np.full((len(LABELS), len(LABELS)), 0.5) for _ in range(2)]
    for r in sorted(rows, key=lambda r: (bytes(r.features), bytes(r.seeds))):
        y = np.frombuffer(r.seeds, np.int32)
        features.append(np.frombuffer(r.features, np.int32).reshape(-1, 10))
        bare = np.frombuffer(r.bare, np.int32).reshape(-1, 10)
        features.append(bare)
        labels += [y, np.zeros(len(bare), np.int32)]
        for table, ties in zip(joint, (r.near, r.alike)):
            at = np.frombuffer(ties, np.int32).reshape(-1, 2)
            np.add.at(table, (y[at[:, 0]], y[at[:, 1]]), 1)
    x, y = np.concatenate(features), np.concatenate(labels)
    tokens, bias = _fit_tokens(x, y)
    ratios = [np.log(t * t.sum() / (t.sum(axis=1, keepdims=True) * t.sum(axis=0, keepdims=True))) for t in joint]
    return FieldModel(tokens, bias, [np.clip(r, -3, 3) for r in ratios])


def _fit_tokens(x: np.ndarray, y: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression on hashed features."""
    k = len(LABELS)
    w, bias = np.zeros((FEATURES, k)), np.zeros(k)
    bias[0] = 2.0
    if not len(y):
        return w, bias
    target = np.eye(k)[y]
    mean, speed = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = w[x].sum(axis=1) + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        diff = p / p.sum(axis=1, keepdims=True) - target
        g = np.stack([np.bincount(x.reshape(-1), np.repeat(diff[:, c], x.shape[1]), FEATURES) for c in range(k)], axis=1) / len(y)
        g += 1e-4 * w
        mean, speed = 0.9 * mean + 0.1 * g, 0.99 * speed + 0.01 * g * g
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-8)
    return w, bias


def label_block(model: FieldModel, texts: list[tuple[int, str]]) -> dict[int, list[tuple[str, int, int, bool]]]:
    """Spans ``(kind, start, end, from a pattern)`` by row; those of the field overlap none of the patterns'."""
    graph, out = Graph(), {}
    for row, text in texts:
        known = pattern_spans(text)
        out[row] = [(*s, True) for s in known]
        graph.add(row, text, known)
    if not graph.spans:
        return out
    belief = model.beliefs(graph)
    best, seeds = belief.argmax(axis=1), np.array(graph.seeds)
    for node in np.flatnonzero((best > 0) & ((seeds == 0) | (seeds == LABELS.index("secret"))) & (belief.max(axis=1) >= CERTAIN)).tolist():
        row, lo, hi = graph.spans[node]
        if not any(a < hi and lo < b for _, a, b, _ in out[row]):
            out[row].append((LABELS[best[node]], lo, hi, False))
    return out


SPANS = "array<struct<kind:string,start:bigint,end:bigint,pattern:boolean>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])


def find_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """``(doc_id, spans)`` for every document; places are code points, the end exclusive.

    ``docs`` has ``(doc_id, text)``. Null and empty texts have no spans; repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts_with_data(batches):
            found = label_block(shared.value, texts)
            spans = [[dict(zip(("kind", "start", "end", "pattern"), s)) for s in found.get(i, ())] for i in range(rows.num_rows)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(spans, pa.list_(_SPAN))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, spans {SPANS}")


def redact_personal_data(docs: DataFrame, model: FieldModel) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in square brackets; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts_with_data(batches):
            found, changed = label_block(shared.value, texts), {}
            for row, text in texts:
                parts, at = [], 0
                for kind, lo, hi, _ in sorted(found[row], key=lambda s: (s[1], -s[2])):
                    if hi > at:
                        parts += [text[at:max(lo, at)], f"[{kind}]" if lo >= at else ""]
                        at = hi
                if parts:
                    changed[row] = "".join(parts) + text[at:]
            if changed:
                column = rows.schema.get_field_index("text")
                texts_now = rows.column("text").to_pylist()
                for row, text in changed.items():
                    texts_now[row] = text
                rows = rows.set_column(column, rows.schema.field("text"), pa.array(texts_now, rows.schema.field("text").type))
            yield rows

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_personal_data(docs))

    def joined(spans: Column) -> Column:
        order = F.array(*[F.lit(k) for k in LABELS])
        keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("k"), s["start"].alias("a"),
                                                      s["end"].alias("b"), s["kind"].alias("kind")))
        return F.concat_ws(",", F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["a"], s["b"])))

    exact = F.filter("spans", lambda s: s["pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
