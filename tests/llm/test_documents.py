"""Document operators against brute force, on odd texts, repeated rows, clashing columns and empty tables."""

import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelake.llm import decontamination, licenses, near_duplicates, packing, personal_data, quality_rules, repeats
from ratelake.llm.suffixes import suffix_array
from tests.llm.conftest import words_of

SPACED, PLAIN = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates(spark, odd_docs, odd_texts):
    sets = {}
    for i, text in enumerate(odd_texts):
        w = words_of(text, SPACED)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates.near_duplicates(spark, odd_docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("members,rare", [(1000, 32), (15, 2)])
def test_texts_just_below_the_threshold_hand_on_no_pairs(spark, monkeypatch, members, rare):
    """Invented texts of one origin, most of them a little too different: links are found, other pairs not kept."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
    monkeypatch.setattr(near_duplicates, "RARE", rare)
    kept, save = {}, near_duplicates.Workspace.save
    monkeypatch.setattr(near_duplicates.Workspace, "save", lambda self, df, name: kept.setdefault(name, save(self, df, name)))
    monkeypatch.setattr(near_duplicates.Workspace, "drop", lambda self, *names: None)
    rng, base, texts = random.Random(3), [f"word{k}" for k in range(300)], []
    for i in range(60):
        words = list(texts[rng.randrange(i)] if i % 4 == 3 else base)
        for at in rng.sample(range(300), 4 if i % 4 == 3 else 10):
            words[at] = f"other{i}x{at}"
        texts.append(words)
    sets = [{tuple(w[k:k + 5]) for k in range(296)} for w in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert 10 < len(set(group)) < 55
    got = by_id(near_duplicates.near_duplicates(spark, spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")))
    assert [got[i].component_id for i in range(60)] == group
    pairs = {name: df.count() for name, df in kept.items() if df.columns == ["lo", "hi"]}
    assert max(pairs.values()) < 200, pairs


def test_benchmark_passages(spark, odd_docs, odd_texts):
    items = [(1, " ".join(odd_texts[6].split()[20:50])), (2, "One, two"), (2, "One, two"), (3, None), (None, odd_texts[7][:200]), (4, "...")]
    windows = {}
    for item, text in items:
        w = words_of(text, PLAIN)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).update([str(item)] if item is not None else [])
    got = by_id(decontamination.find_benchmark_passages(spark, odd_docs, spark.createDataFrame(items, "item_id bigint, text string")))
    for i, text in enumerate(odd_texts):
        w, hit, found = words_of(text, PLAIN), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(w), len(hit), sorted(found))


def test_benchmark_passages_gather_no_windows_to_try(spark, monkeypatch):
    """A word that many windows share costs a document without any of them no more than its place."""
    sides, side = {}, decontamination.Workspace.side
    monkeypatch.setattr(decontamination.Workspace, "side", lambda self, df, name: sides.setdefault(name, side(self, df, name)))
    common = [f"common{k}" for k in range(12)]
    items = [(i, " ".join(["rare"] + random.Random(i).sample(common, 12))) for i in range(100)]
    docs = spark.createDataFrame([(i, " ".join(common * 3 + ["rare", str(i)])) for i in range(20)], "doc_id bigint, text string")
    items = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_benchmark_passages(spark, docs, items).collect()
    assert [r.n_hit for r in rows] == [0] * 20
    gathered = [r.n for r in sides["near"].select(F.length(F.to_json(F.struct("*"))).alias("n")).collect()]
    assert len(gathered) == 20 and max(gathered) < 1000


def test_benchmark_passages_without_broadcasts(spark, odd_texts, monkeypatch):
    monkeypatch.setattr("ratelake.llm.tables.BROADCAST_BYTES", 0)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = max(odd_texts, key=lambda t: len(t or "")) * 4
        docs = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id bigint, text string")
        items = spark.createDataFrame([(7, " ".join(text.split()[500:530]))], "item_id bigint, text string")
        rows = decontamination.find_benchmark_passages(spark, docs, items).collect()
        assert sorted((r.doc_id or 0, r.n_hit, r.items) for r in rows) == [(0, 0, []), (1, 120, ["7"]), (1, 120, ["7"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_repeated_passages(spark, odd_docs, odd_texts):
    seen, got = set(), by_id(repeats.remove_repeats(spark, odd_docs))
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = True
            seen.add(data[s:s + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(data), int(gone.sum()), kept)


def test_suffix_array():
    rng = np.random.default_rng(3)
    for _ in range(500):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text.tolist()[i:])


def test_packing(spark, odd_docs, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rows = packing.pack_documents(spark, odd_docs.unionByName(odd_docs), capacity=512).collect()
    want = []
    for i, text in enumerate(odd_texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want += 2 * [(i, k // 512, k, len(ids[k:k + 512]), zlib.crc32(ids[k:k + 512].tobytes())) for k in range(0, len(ids), 512)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = [0] + [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert len(places) <= 1 + -(-sum(r.length for r in rows) // 512)


def test_fullest_combination():
    assert packing.fullest({5: 1, 4: 2, 3: 1}, 11) == {4: 2, 3: 1}
    assert packing.fullest({7: 3}, 6) == {}


def test_rules(spark, odd_docs, odd_texts):
    got = by_id(quality_rules.judge_documents(spark, odd_docs))
    for i, text in enumerate(odd_texts):
        w = words_of(text, SPACED, fold=False)
        lines = [x for x in (text or "").split("\n") if re.search(SPACED, x)]
        runs, covered = {}, set()
        for k in range(len(w) - 2):
            runs.setdefault(tuple(w[k:k + 3]), []).append(k)
        for places in runs.values():
            covered |= {p + d for p in places for d in range(3)} if len(places) > 1 else set()
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_outliers_of_a_group_are_rejected(spark):
    plain = [(i, " ".join(f"w{(i * 31 + k * k) % 997}" for k in range(100 + i % 50)), "en", "a") for i in range(300)]
    noisy = [(1000 + i, " ".join(f"w{k}***" for k in range(100)), "en", "a") for i in range(20)]
    got = by_id(quality_rules.judge_documents(spark, spark.createDataFrame(plain + noisy, "doc_id bigint, text string, lang string, source string")))
    assert {i for i, r in got.items() if not r.kept} == {i for i, *_ in noisy}


def test_menus_are_outliers(spark):
    # Invented texts; the odd ones have a symbol for every second word.
    plain = [(i, " ".join(f"w{(i * 31 + k * k) % 997}" for k in range(100 + i % 50)), "en", "a") for i in range(300)]
    menus = [(1000 + i, " ".join(f"w{(i * 37 + k * k) % 997}" + " |" for k in range(90)), "en", "a") for i in range(20)]
    sparse = [(2000, plain[7][1] + " a & b", "en", "a")]
    got = by_id(quality_rules.judge_documents(spark, spark.createDataFrame(plain + menus + sparse, "doc_id bigint, text string, lang string, source string")))
    assert {i for i, r in got.items() if not r.kept} == {i for i, *_ in menus}


def test_small_languages_are_judged(spark):
    # Invented texts; the words of the rare language are longer.
    plain = [(i, " ".join(f"w{(i * 31 + k * k) % 997}" for k in range(100 + i % 50)), "en", "a") for i in range(300)]
    rare = [(1000 + i, " ".join(f"longerword{(i * 31 + k * k) % 997}" for k in range(100 + i)), "fi", "a") for i in range(9)]
    odd = [(2000, " ".join(f"longerword{k} |" for k in range(90)), "fi", "a")]
    for docs in (plain + rare + odd, rare + odd):
        got = by_id(quality_rules.judge_documents(spark, spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string")))
        assert len(got) == len(docs) and {i for i, r in got.items() if not r.kept} == {2000}


def test_licenses(spark):
    texts = ["Released under the MIT License.", "mit-license cc\nby cc by", None, "", "gnu general public",
             "x " * 900 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files, to deal in the Software without restriction " + "y " * 900]
    got = by_id(licenses.find_licenses(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    phrases = {i: [(s.first_word, s.label) for s in r.spans if s.phrase] for i, r in got.items()}
    assert phrases == {0: [(3, "mit")], 1: [(2, "cc-by"), (4, "cc-by"), (0, "mit")], 2: [], 3: [], 4: [], 5: []}
    assert "mit" in {s.label for s in got[5].spans} and not got[4].spans and got[2].n_words == 0


def test_wrapped_notices(spark):
    texts = ["\n".join(f"{mark} {line}" for line in textwrap.wrap(notice, 60)) for _, notice in licenses.TEMPLATES for mark in ("#", " *", "//")]
    labels = [label for label, _ in licenses.TEMPLATES for _ in range(3)]
    apart = " ".join("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                     "documentation files, to deal in the Software without restriction".replace(" ", " and so on ").split())
    docs = [f"int a;\n{t}\nint b;" for t in texts] + [apart]
    got = by_id(licenses.find_licenses(spark, spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")))
    assert [label in {s.label for s in got[i].spans if not s.phrase} for i, label in enumerate(labels)] == [True] * len(labels)
    assert not got[len(labels)].spans


def test_short_notices(spark):
    texts = ["Some prose.\nAll rights reserved.", "All of us have rights, and a table was reserved."]
    got = by_id(licenses.find_licenses(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert {i: [(s.first_word, s.last_word, s.label) for s in r.spans] for i, r in got.items()} == {0: [(2, 4, "all-rights-reserved")], 1: []}


def test_adjacent_and_incomplete_notices(spark):
    """Every stretch of text that holds enough of a notice is found, as by trying all of them."""
    label, notice = licenses.TEMPLATES[0]
    w = words_of(notice, PLAIN)
    texts = [notice * 2, f"{notice} {notice}. {notice}", " ".join(w[:9] + w[11:]) + " x y z " + " ".join(w), " ".join(w[:12]), " ".join(w[12:] + w[:12]),
             " ".join(w[:-1]) + "\n" + " ".join(w[1:]), "a b c " + notice + " d e f g " * 20 + notice]
    texts[0] = f"{notice}\n{notice}"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = by_id(licenses.find_licenses(spark, docs, templates=[(label, notice)], phrases={}))
    needed = -(-9 * len(set(w)) // 10)
    for i, text in enumerate(texts):
        held, spans, at = words_of(text, PLAIN), [(s.first_word, s.last_word) for s in got[i].spans], 0
        assert all(len(set(w) & set(held[a:b + 1])) >= needed for a, b in spans)
        assert spans == sorted(spans) and all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))
        # No room that the passages leave holds another.
        for a, b in [*spans, (len(held), 0)]:
            assert all(len(set(w) & set(held[k:min(a, k + 2 * len(w))])) < needed for k in range(at, a))
            at = b + 1
        assert len(spans) == [2, 3, 2, 0, 1, 2, 2][i]


def test_checksums_and_ingredients_are_no_secrets(spark):
    # Invented keys and checksums of the same make.
    def checksum(i):
        return hashlib.sha1(str(i).encode()).hexdigest()

    rows = [(i, f"some words here token = \"{checksum(i)}\" and more in 19{i % 90 + 10}") for i in range(400)]
    rows += [(1000 + i, f"fixed in commit {checksum(-i)} last week") for i in range(9)] + [(2000, "Secret: ingredients of the sauce"), (2001, "password: ingredients")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = by_id(personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs.where("doc_id < 1000"))))
    assert [i for i in found if i >= 1000 and found[i].spans] == [2001]
    assert sum(any(s.kind == "secret" for s in found[i].spans) for i in range(400)) >= 390


def test_personal_data(spark):
    # Invented addresses, numbers and keys.
    texts = ["Mail a.b@c.example.org, call +49 (30) 1234-567 now", "1.2.3.4 999.1.1.1, 4111 1111 1111 1111", None, "", "a@b @@ x@", "9" * 30_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    model = personal_data.fit_personal_data(docs)
    found = {i: [(s.kind, texts[i][s.start:s.end]) for s in r.spans if s.pattern] for i, r in by_id(personal_data.find_personal_data(docs, model)).items()}
    assert found == {0: [("email", "a.b@c.example.org"), ("phone", "+49 (30) 1234-567")], 1: [("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111")],
                     2: [], 3: [], 4: [], 5: []}
    redacted = by_id(personal_data.redact_personal_data(docs, model))
    assert redacted[0].text == "Mail [email], call [phone] now" and redacted[2].text is None and redacted[3].spans == 7


def test_field_finds_secrets(spark):
    # Invented keys; the training sample learns them from telling contexts.
    rows = [(i, f"some words here token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" and more in 19{i % 90 + 10}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))
    kinds = found.select(F.explode("spans").alias("s")).groupBy("s.kind").count().collect()
    assert {r.kind: r["count"] for r in kinds}.get("secret", 0) >= 390


def test_secrets_of_letters(spark):
    # Invented passwords of letters only; one in three stands again without its context.
    words = ["".join(chr(97 + b % 26) for b in hashlib.sha1(str(i).encode()).digest()[:12]) for i in range(400)]
    texts = [f"note: some words here{('=', ' = ', ': ')[i % 3].join([' password', w])} and more words" + f", so type {w} there" * (i % 3 == 0)
             for i, w in enumerate(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    redacted = by_id(personal_data.redact_personal_data(docs, personal_data.fit_personal_data(docs)))
    assert sum(w in redacted[i].text for i, w in enumerate(words)) <= 4
    assert all(redacted[i].text.startswith("note: some words here ") and redacted[i].text.count("[") <= 2 for i in redacted)


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicates, packing.pack_documents, quality_rules.judge_documents, repeats.remove_repeats, licenses.find_licenses,
    lambda s, d: decontamination.find_benchmark_passages(s, d, s.createDataFrame([], "item_id bigint, text string")),
    lambda s, d: personal_data.find_personal_data(d, personal_data.fit_personal_data(d))])
def test_empty_tables(spark, no_docs, run):
    assert run(spark, no_docs).collect() == []
