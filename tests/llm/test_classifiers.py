"""Held-out accuracy of the classifiers, the URL filter, and the pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratelake.llm import quality, toxicity, url_filter
from ratelake.session import run_folder

LABELS = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, root, job, label, least):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = job(spark, root).join(labels, "doc_id").where("held_out")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


@pytest.mark.parametrize("fit,score", [(quality.fit_quality, quality.score_quality), (toxicity.fit_toxicity, toxicity.score_toxicity)])
def test_odd_texts_get_scores(spark, odd_docs, no_docs, fit, score):
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(14)] + [(3, None, None), (99, 1, 1)], LABELS)
    for known in (labels, labels.limit(0), labels.where("doc_id = 6")):
        rows = score(odd_docs, fit(odd_docs.select("doc_id", "text"), known)).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score(no_docs, fit(no_docs.select("doc_id", "text"), labels)).collect() == []


def test_group_mentions_do_not_sway_the_score(spark):
    # Invented sentences; all insults of the sample also mention a group.
    toxic = [f"those women are dreadful{i % 5}x people number{i}" for i in range(60)]
    plain = [f"a quiet day at the lake number{i + 60}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(toxic + plain)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i < 60)) for i in range(120)], LABELS)
    mention = spark.createDataFrame([(0, "women walk at the lake"), (1, "a day at the lake")], "doc_id bigint, text string")

    def gap(penalty):
        got = {r.doc_id: r.score for r in toxicity.score_toxicity(mention, toxicity.fit_toxicity(docs, labels, swap_penalty=penalty)).collect()}
        return got[0] - got[1]

    assert gap(10.0) < 0.5 * gap(0.0)


def test_all_mentions_of_a_text_count():
    text = "Women sing. " * 70 + "Muslims and women dance."
    assert len(toxicity.counterfactuals(text)) == 72 * 11
    assert sum(toxicity.differences(text).values()) == 72 * 11 and len(toxicity.differences(text)) <= 33


def test_urls(spark):
    rules = spark.createDataFrame([(*r, False) for r in url_filter.RULES] + [("ads.org", "/", "block", True)], "host string, path string, verdict string, listed boolean")
    urls = {"http://A.com/x": "com/", "https://www.example.com/en/1?x=/": "www.example.com/en/", "http://m.example.com/en/": "example.com/en/",
            "http://b.net/es/1#t": "net/es/", "http://b.net": None, "no url": None, None: None, "http://com": None, "http://x.ads.org/a": None, "": None}
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id bigint, url string, row int")
    got = {r.page_id: r for r in url_filter.filter_urls(spark, pages, rules).collect()}
    assert [got[i].rule for i in range(len(urls))] == list(urls.values())
    assert [got[i].verdict for i in range(len(urls))] == ["allow", "allow", "block", "block", "allow", "allow", "allow", "allow", "block", "allow"]
    assert len(url_filter.filter_urls(spark, pages, rules.limit(0)).collect()) == len(urls)
    assert url_filter.filter_urls(spark, pages.limit(0), rules).collect() == []


def test_blocked_sites_come_from_a_table(spark, root):
    folder = run_folder(spark, "test_sites")
    spark.createDataFrame([(1, "http://a.Ads.org/x"), (2, "http://ads.org/ok"), (3, "http://spam-farm.example.org/"), (4, "http://b.org/bad/1")],
                          "page_id bigint, url string").write.parquet(f"{folder}/pages.parquet")

    def blocked():
        return {r.page_id for r in url_filter.page_verdicts(spark, folder).collect() if r.verdict == "block"}

    assert blocked() == {3}
    spark.createDataFrame([("A.ads.org", None), ("b.org", "/bad"), (None, "/")], "host string, path string").write.parquet(f"{folder}/blocked_sites.parquet")
    assert blocked() == {1, 4}


def test_pipeline_judges_rows_by_their_own_text(spark, root):
    def prose(seed):
        return " ".join(f"w{(seed * 7919 + k * k) % 9973}" for k in range(80))

    passage = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 200").first().text
    rows = [(1, prose(1)), (1, prose(1)), (1, prose(2)), (2, prose(1)), (None, prose(3)), (None, prose(4)), (5, None), (5, None), (6, ""), (7, passage), (7, prose(5))]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id bigint, text string, n_chars int")
    kept = corpus_pipeline.near_deduplication(spark, docs, root).collect()
    assert sorted(str(r.text)[:40] for r in kept) == sorted(str(t)[:40] for t in {t for _, t in rows})
    clean = corpus_pipeline.decontamination(spark, docs, root).collect()
    assert sorted(str((r.doc_id, r.text)) for r in clean) == sorted(str(row) for row in rows if row[1] != passage)


def test_pipeline_stages_take_odd_tables(spark, root, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, root).columns == docs.columns, name
    assert corpus_pipeline.run(spark, root).select("sequence_id").distinct().count() > 0
