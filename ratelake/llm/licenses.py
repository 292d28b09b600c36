"""License notices in documents: exact phrases, and passages similar to known notices.

The similarity search is an exact set-similarity join by containment. A template's words are ordered by
how many documents hold them, rarest first. A passage that contains at least the threshold's share of
them must hold one of the first few, so only the surroundings of such a word are looked at, and what
they contain is counted exactly. Passages run over line breaks, as notices are wrapped, and are at most
twice as long as the template, which leaves room for comment marks and inserted names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm.tables import share_package
from ratelake.llm.text import ALPHANUMERIC, TextBlock, find_words, hash_words, text_blocks

#: Phrases whose words, standing consecutively, name a license, and the label of each.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Opening statements of common license notices, and the label of each.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http www apache org licenses LICENSE 2.0"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
    ("all-rights-reserved", "All rights reserved. No part of this publication may be reproduced, distributed or "
                            "transmitted in any form or by any means without the prior written permission of the publisher"),
]
CONTAINMENT = 0.9

SCHEMA = ("doc_id bigint, n_words bigint, "
          "spans array<struct<first_word:bigint,last_word:bigint,label:string,phrase:boolean,containment:double>>")


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    block = TextBlock(None, data, np.array([0, len(data)]))
    words = find_words(block, ALPHANUMERIC)
    return hash_words(data, words.starts, words.ends)


class _Templates:
    """Templates as ordered places in one vocabulary, and where their prefixes end."""

    def __init__(self, templates: list[tuple[str, str]], containment: float, texts_with: dict[int, int]):
        sets = [np.unique(_hashes(text)) for _, text in templates]
        words = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        rarity = np.array([texts_with.get(int(w.view(np.int64)), 0) for w in words], dtype=np.int64)
        self.vocabulary, self.order = words, np.empty(len(words), np.int64)
        self.order[np.lexsort((words, rarity))] = np.arange(len(words))
        self.labels = [label for label, _ in templates]
        self.members = [np.sort(self.order[np.searchsorted(words, s)]) for s in sets]
        self.needed = [max(1, math.ceil(containment * len(m) - 1e-9)) for m in self.members]
        self.longest = [2 * len(_hashes(text)) for _, text in templates]
        self.by_prefix: dict[int, list[int]] = {}
        for k, (m, need) in enumerate(zip(self.members, self.needed)):
            for place in m[:len(m) - need + 1].tolist():
                self.by_prefix.setdefault(place, []).append(k)
        self.prefix = np.zeros(len(words) + 1, bool)
        self.prefix[list(self.by_prefix)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the rarity order, or the vocabulary's size if it is in no template."""
        n = len(self.vocabulary)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(n - 1, 0))
        return np.where(self.vocabulary[at] == hashes, self.order[at], n) if n else np.zeros(len(hashes), np.int64)

    def passage(self, k: int, places: list[int]) -> tuple[int, int, int] | None:
        """First and last word of the first passage that holds enough of template ``k``, and how many of its words.

        It goes on as long as every further word of the template is a new one. None if no passage holds enough.
        """
        members, held, begin = set(self.members[k].tolist()), Counter(), 0
        at = [i for i, place in enumerate(places) if place in members]
        if len({places[i] for i in at}) < self.needed[k]:
            return None
        for n, end in enumerate(at):
            held[places[end]] += 1
            while end - at[begin] >= self.longest[k] or held[places[at[begin]]] > 1:
                held[places[at[begin]]] -= 1
                if not held[places[at[begin]]]:
                    del held[places[at[begin]]]
                begin += 1
            if len(held) >= self.needed[k]:
                for more in at[n + 1:]:
                    if places[more] in held or more - at[begin] >= self.longest[k]:
                        break
                    held[places[more]], end = 1, more
                return at[begin], end, len(held)
        return None


def _phrase_places(hashes: np.ndarray, rows: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    n = len(hashes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    hit = rows[:n] == rows[len(phrase) - 1:]
    for k, word in enumerate(phrase):
        hit &= hashes[k:k + n] == word
    return np.flatnonzero(hit)


def _template_words(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = vocabulary.value, np.zeros(len(vocabulary.value), np.int64)
        for block in text_blocks(batches, "text"):
            spans = find_words(block, ALPHANUMERIC)
            hashes = hash_words(block.data, spans.starts, spans.ends)
            rows = np.repeat(np.arange(len(block.offsets) - 1), spans.counts)
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            known = words[at] == hashes
            held = np.unique(rows[known] * len(words) + at[known]) % len(words)
            counts += np.bincount(held, minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "texts"])
    return run


def find_licenses(spark: SparkSession, docs: DataFrame, *, phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None, containment: float = CONTAINMENT,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, spans)`` for every document.

    Spans are the places of license phrases (``phrase`` true) and the passages similar to a template. Words
    are runs of letters, digits and non-ASCII characters, A-Z lower-cased, counted from 0. Null and empty
    texts have no words and no spans. Repeated rows each get a row; other columns are ignored.
    """
    share_package(spark)
    phrases, templates = PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    counts: dict[int, int] = {}
    if templates:
        vocabulary = spark.sparkContext.broadcast(np.unique(np.concatenate([_hashes(t) for _, t in templates])))
        counted = source.select("text").mapInArrow(_template_words(vocabulary), "word bigint, texts bigint")
        counts = {r.word: r.n for r in counted.groupBy("word").agg(F.sum("texts").alias("n")).collect()}
    known = spark.sparkContext.broadcast((_Templates(templates, containment, counts),
                                          [(_hashes(p), label) for p, label in phrases.items()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices, names = known.value
        for block in text_blocks(batches, "text"):
            words = find_words(block, ALPHANUMERIC)
            hashes = hash_words(block.data, words.starts, words.ends)
            rows = np.repeat(np.arange(len(block.offsets) - 1), words.counts)
            spans: list[list[dict]] = [[] for _ in range(len(block.offsets) - 1)]

            def add(lo: int, hi: int, label: str, phrase: bool, share: float) -> None:
                row = int(rows[lo])
                base = int(words.first[row])
                spans[row].append({"first_word": lo - base, "last_word": hi - base, "label": label, "phrase": phrase,
                                   "containment": share})

            for phrase, label in names:
                for at in _phrase_places(hashes, rows, phrase).tolist():
                    add(at, at + len(phrase) - 1, label, True, 1.0)
            places = notices.places(hashes)
            hits = np.flatnonzero(notices.prefix[places]) if len(notices.vocabulary) else np.zeros(0, np.int64)
            done = [-1] * len(notices.labels)
            for hit, row in zip(hits.tolist(), rows[hits].tolist()):
                for k in notices.by_prefix[int(places[hit])]:
                    reach = notices.longest[k]
                    while hit > done[k]:
                        lo, hi = max(int(words.first[row]), hit - reach + 1, done[k] + 1), min(int(words.first[row + 1]), hit + reach)
                        found = notices.passage(k, places[lo:hi].tolist())
                        if not found:
                            break
                        first, last, common = found
                        add(lo + first, lo + last, notices.labels[k], False, common / len(notices.members[k]))
                        done[k] = lo + last
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(words.counts.astype(np.int64)),
                 pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string()),
                                                     ("phrase", pa.bool_()), ("containment", pa.float64())])))],
                names=["doc_id", "n_words", "spans"])

    return source.mapInArrow(run, SCHEMA)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document: those of exact phrases, and all."""
    found = find_licenses(spark, spark.read.parquet(f"{root}/documents.parquet"))
    named = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(named, lambda s: s["first_word"])

    def labels(spans):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))

    return found.select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["containment"])), F.lit(0.0)).alias("score"))
