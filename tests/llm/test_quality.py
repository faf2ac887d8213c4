"""Tests for the quality classifier and its site priors. All texts and hosts are synthetic."""

import random
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.filters.quality import (
    QualityModel,
    fit_quality,
    score_quality,
    parse_host_and_path,
)
from tablewright.llm.filters.training import fit_logistic
from tests.comparison import rows_of, run_sql
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    select_columns,
    generate_text,
)

PAGES_SCHEMA = "doc_id long, text string, host string, path string"
LABELS_SCHEMA = "doc_id long, quality int"
GOOD, DOUBTFUL, JUNK = "aaaa", "Aaaa", "AAAA"


@pytest.fixture(scope="module")
def by_capitals(spark):
    """Return an uppercase-ratio model that scores GOOD near 1, JUNK near 0 and DOUBTFUL at 0.5."""
    untrained_model = fit_quality(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    return QualityModel(20.0, (-40.0, *untrained_model.weights[1:]), base_rate=0.5)


def score_pages(spark, model, pages):
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    scored = score_quality(
        create_df(spark, PAGES_SCHEMA, rows), model, F.col("host"), F.col("path")
    )
    return scored.orderBy("doc_id").collect()


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.logistic(size=20_000) < 0.5 + features @ [2.0, -1.0]
    assert fit_logistic(features, labels, [0, 0, 0], 0.1) == pytest.approx(
        [0.5, 2, -1], abs=0.1
    )


def test_site_prior_dominates_only_for_ambiguous_text(spark, by_capitals, as_if_large):
    sites = {
        ("fine", ""): [GOOD] * 40,
        ("spam", ""): [JUNK] * 40,
        ("tiny", ""): [JUNK],
        ("mixed", "news"): [GOOD] * 40,
        ("mixed", "ads"): [JUNK] * 40,
        ("unseen", ""): [],
    }
    test_pages = [
        *[(DOUBTFUL, *site) for site in sites],
        (GOOD, "spam", ""),
        (JUNK, "fine", ""),
    ]
    background_pages = [
        (text, *site) for site, texts in sites.items() for text in texts
    ]
    rows = score_pages(spark, by_capitals, test_pages + background_pages)
    fine, spam, tiny, news, ads, unseen, good_on_spam, junk_on_fine = (
        r.quality for r in rows[:8]
    )
    assert min(fine, news, good_on_spam) > 0.9 and max(spam, ads, junk_on_fine) < 0.1
    assert (
        spam
        < tiny
        < unseen
        == pytest.approx(np.mean([row.text_quality for row in rows]))
    )


@pytest.mark.parametrize("true_strength", [4, 30])
def test_host_shrinkage_strength_is_estimated_from_corpus(
    spark, by_capitals, true_strength
):
    rng = random.Random(0)
    rates = [
        rng.betavariate(0.7 * true_strength, 0.3 * true_strength) for _ in range(400)
    ]
    pages = [
        (GOOD if rng.random() < rate else JUNK, str(host), str(page % 3))
        for host, rate in enumerate(rates)
        for page in range(30)
    ]
    rows = score_pages(
        spark, by_capitals, [(DOUBTFUL, "new", "a"), (JUNK, "new", "b"), *pages]
    )
    global_mean = np.mean([row.text_quality for row in rows])
    # The host's only other page is junk, so the posterior is global_mean * strength / (1 + strength).
    strength = rows[0].host_prior / (global_mean - rows[0].host_prior)
    assert abs(log(strength / true_strength)) < 0.35


def test_scores_edge_case_rows_with_null_host_and_path(spark):
    rows = make_edge_case_rows()
    texts = [
        generate_text(50, seed) if seed % 2 else "BUY!! NOW!! " * seed
        for seed in range(60)
    ]
    labels = [*[(seed, seed % 2) for seed in range(60)], (1, 1), (2, None), (None, 0)]
    training_docs = create_documents_df(spark, list(enumerate(texts)), "features")
    model = fit_quality(training_docs, create_df(spark, LABELS_SCHEMA, labels))
    docs = create_documents_df(spark, rows, "quality", "text_quality", "seen", "good")
    scored = score_quality(
        docs, model, F.when(F.col("doc_id") > 5, "host"), F.lit(None)
    )
    actual = select_columns(scored, "text", "quality", "good")
    assert len(actual) == len(rows) and {extra for _, _, extra in actual} == {"extra"}
    for text, quality, _ in actual:
        assert 0 <= quality <= 1 and (quality > 0) == bool((text or "").strip())
    assert dict(row[:2] for row in actual)[generate_text(50, 1)] > 0.9


def test_model_fit_without_labels_accepts_all_texts(spark):
    model = fit_quality(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert score_pages(spark, model, []) == []
    rows = score_pages(spark, model, [(JUNK, "a", ""), (GOOD, "b", "")])
    assert all(row.quality > 0.5 for row in rows)


def test_parses_host_and_path_from_urls(spark):
    urls = [
        ("https://WWW.Example.org/en/a/1?x=/y/",),
        ("http://m.example.org/top",),
        ("no url",),
    ]
    sites = create_df(spark, "url string", urls).select(*parse_host_and_path("url"))
    assert rows_of(sites) == [
        (None, None),
        ("example.org", "en"),
        ("m.example.org", ""),
    ]


def test_query_is_accurate_on_held_out_documents(spark, large_sample_dir):
    labels = dict(run_sql(large_sample_dir, "SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, large_sample_dir).collect()
    label_prediction_pairs = [
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    ]
    junk_rejected, junk_accepted, good_rejected = map(
        label_prediction_pairs.count, [(0, 0), (0, 1), (1, 0)]
    )
    assert (
        junk_rejected > 50
        and junk_accepted <= 0.03 * junk_rejected
        and good_rejected <= 0.03 * junk_rejected
    )
