"""Spelling variants, token alignment and vector search against brute force, on small invented rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from ratelake.llm import spelling_variants, token_alignment, vector_search


def spelling(rows):
    """What the corpus ``rows`` of (id, text) gives, by comparing patterns with one letter left out."""
    n = Counter()
    for i, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{i}:{word}".encode())
            n[word[:h % len(word)] + word[h % len(word) + 1:] if h % 31 == 0 else word] += 1
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near, patterns = defaultdict(set), defaultdict(set)
    for w in n:
        for k in range(len(w)):
            patterns[len(w), k, hash((w[:k], w[k + 1:]))].add(w)
            if w[:k] + w[k + 1:] in n:
                near[w].add(w[:k] + w[k + 1:])
                near[w[:k] + w[k + 1:]].add(w)
    for group in patterns.values():
        for w in group:
            near[w] |= group - {w}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 10 * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    return out


def found_spelling(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_spelling_variants(spark, odd_docs, odd_texts, no_docs):
    rng = random.Random(3)
    stems = ["".join(rng.choice("aeinrstéÿ") for _ in range(rng.randint(7, 10))) for _ in range(60)]

    def misspelt(word):
        k = rng.randrange(len(word) + 1)
        return word[:k] + rng.choice(["", "e", "é"]) + word[k + rng.randint(0, 1):]

    texts = odd_texts + [" ".join(w if rng.random() < .9 else misspelt(w) for w in rng.choices(stems, range(1, 61), k=3000)) for _ in range(4)]
    texts += ["aaaaaaa aaaaaaaa aaaaaaaaa " * 3, ("y" * 600 + " " + "y" * 601 + " " + "y" * 300 + "z" + "y" * 299 + " ") * 2]
    texts += ["recover " * 300 + "recoverr " * 25 + "rrecoverr", "rrecoverr", "Recover× " * 2]
    docs = spark.createDataFrame([(i, t, "w", i) for i, t in enumerate(texts)], "doc_id bigint, text string, word string, n int")
    want = spelling(enumerate(texts))
    assert found_spelling(spelling_variants.spelling_variants(spark, docs)) == want
    assert any(form and root != form for form, root, *_ in want.values())
    assert spelling_variants.spelling_variants(spark, no_docs).collect() == []


def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, token_alignment.BYTE_VOCABULARY), encoding="utf-8") as a, \
            open(os.path.join(folder, token_alignment.PIECE_VOCABULARY), "rb") as b:
        return token_alignment.ByteTokenizer(a.read()), token_alignment.PieceTokenizer(b.read())


def alignment(texts):
    """Groups and links of each text by walking both token lists."""
    a, b = tokenizers()
    out, links, total = [], [], Counter()
    for text in texts:
        raw, spans = (" " + (text or "")).encode(), []
        for side, ids in ((a, a.slow.encode(raw.decode(), add_special_tokens=False).ids), (b, b.model.encode(text or ""))):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(side.entries[i]), i))
                at = own[-1][1]
            spans.append(own)
        if not text or any(b"".join(side.entries[i] for _, _, i in own) != raw for side, own in zip((a, b), spans)):
            out.append((0, 0, 0, ""))
            links.append([])
            continue
        groups, begin = [], 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            groups.append("|".join(",".join(str(i) for s, e, i in own if begin <= s and e <= end) for own in spans))
            begin = end
        links.append([(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if t < e and s < f])
        total.update(links[-1])
        out.append((len(spans[0]), len(spans[1]), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    top = Counter()
    for (_, j), n in total.items():
        top[j] = max(top[j], n)
    return [(*o[:3], len(x), sum(total[p] == top[p[1]] for p in x), sum(total[p] for p in x), o[3]) for o, x in zip(out, links)]


def test_token_alignment(spark, no_docs):
    # Special tokens, a private symbol for spaces, control characters and mixed scripts, all made up here.
    texts = [None, "", " ", "one", "One two  three\n\n  four", "One two  three\n\n  four", "<|endoftext|> <s></s>", "a▁b", "café \U0001F600‍中文",
             "\x00\x01\ttab", "x" * 700, "incomprehensibilities " * 40, "<0x41>", "ﬁne ½"]
    docs = spark.createDataFrame([(i, t, i, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, row int, pair string")
    want = alignment(texts)
    assert want[4][3] > want[4][2] > 1
    for common in (10_000, 20, 0):
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
               for r in token_alignment.align_tokens(spark, docs, common_pairs=common).collect()}
        assert [got[i] for i in range(len(texts))] == want
    assert token_alignment.align_tokens(spark, no_docs).collect() == []


def test_long_blanks_are_encoded():
    side = tokenizers()[0]
    text = "a" + " " * 300_000 + "b"
    assert b"".join(side.entries[i] for i in side.encode([text])[0]) == text.encode()


def nearest(rows, k=10):
    whole = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if q % 5 == 0:
            best = sorted((-sum(int(x) * int(y) for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + .1 * rng.normal(size=8)]) for i in range(900)]
    rows += [(i, [.5] * 8) for i in range(900, 1500)]
    rows += [(1500, None), (1501, [None] * 8), (1505, [float("nan")] * 8), (1510, [float("inf")] * 8), (None, [1.0] * 8), (1515, []),
             (1520, [3000.0] * 8), (1521, [-3000.0] * 8), (1525, [1.0, 2.0]), (7, [.25] * 8), (7, [.25] * 8), (1530, [0.0] * 8)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, score int")
    got = sorted(tuple(r) for r in vector_search.nearest_vectors(spark, vectors, "vec_id % 5 = 0").collect())
    assert got == nearest(rows)
    few = vectors.where("vec_id < 4")
    assert sorted(tuple(r) for r in vector_search.nearest_vectors(spark, few, "vec_id % 5 = 0").collect()) == nearest(rows[:4])
    assert vector_search.nearest_vectors(spark, vectors.limit(0), "vec_id % 5 = 0").collect() == []
