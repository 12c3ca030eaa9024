"""Tests for data mixing, checking the token totals that fitted sampling rates yield per domain and source."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from railtally.llm.mixing import fit_domain_classifier, fit_mixture
from railtally.llm.queries import mixing_rates, packing_vocabulary, table
from railtally.operators.relational import create_local_df
from tests.llm.corpora import documents, random_text

ALPHABETS = {"code": "ab", "law": "kl", "news": "xy"}


def labels(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, domain string")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents, a fitted domain classifier, and the true domains of the single-domain documents.

    Single-domain documents are mostly code; mixed documents are half law and half news.
    The corpus is skewed towards one source.
    """
    rng = Random(18)
    domains = rng.choices(list(ALPHABETS), [6, 1, 2], k=900)
    texts = [
        random_text(rng, rng.randint(5, 80), ALPHABETS[domain]) for domain in domains
    ]
    texts += [
        f"{random_text(rng, 20, 'kl')} {random_text(rng, 20, 'xy')}" for _ in range(200)
    ]
    rows = [
        (i, text, rng.choice(["web", "web", "web", "books", None]))
        for i, text in enumerate(texts)
    ]
    docs = documents(spark, rows, ", source string")
    labels_df = labels(spark, [*enumerate(domains[:400]), (None, "law"), (401, None)])
    return docs, fit_domain_classifier(docs, labels_df, max_training_rows=300), domains


@pytest.mark.parametrize("max_rate", [1.0, 4.0])
def test_expected_totals_match_targets(corpus, max_rate):
    docs, classifier, domains = corpus
    weights = {"code": 1, "law": 2, "news": 1}

    mixture = fit_mixture(
        docs,
        classifier,
        weights,
        {"web": 2, "books": 1},
        budget=9000,
        max_rate=max_rate,
    )

    rows = sorted(mixture.assign(docs).collect())
    assert (
        np.mean(
            [row.domain == domain for row, domain in zip(rows[400:], domains[400:])]
        )
        > 0.98
    )
    assert (
        np.mean([max(row.posteriors) < 0.9 for row in rows[900:]]) > 0.5
    ), "mixed texts have soft memberships"
    assert all(
        0 <= row.rate <= max_rate and abs(row.copies - row.rate) < 1 for row in rows
    )
    tokens_by_domain = sum(
        row.n_tokens * row.rate * np.array(row.posteriors) for row in rows
    )
    tokens_by_source = [
        sum(row.n_tokens * row.rate for row in rows if row.source == name)
        for name in ("books", "web", None)
    ]
    assert [*tokens_by_domain, *tokens_by_source] == pytest.approx(
        [2250, 4500, 2250, 3000, 6000, 0], abs=20
    )
    assert mixture.totals()["expected"].to_pylist() == pytest.approx(
        [*tokens_by_domain, *tokens_by_source], abs=0.01
    )

    sampled_df = mixture.sample(docs)
    assert sampled_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in sampled_df.collect()) == {
        row.doc_id: row.copies for row in rows if row.copies
    }
    assert sum(row.n_tokens * row.copies for row in rows) == pytest.approx(
        9000, rel=0.15
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_meets_per_source_targets_with_high_source_cardinality(
    spark, corpus, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr("railtally.runtime.MAX_BROADCAST_ROWS", -1)
    texts = [random_text(Random(20), 10, letters) for letters in ALPHABETS.values()]
    sizes = {None: 2} | {f"site {i}": 1 if i < 1100 else 5 for i in range(1150)}
    rows = [(text, source) for source, size in sizes.items() for text in texts * size]
    docs = documents(
        spark, [(i, *row) for i, row in enumerate(rows)], ", source string"
    )

    assignments = fit_mixture(docs, corpus[1]).assign(docs).collect()

    scale = sum(sizes.values()) / sum(size**0.7 for size in sizes.values())
    tokens_by_source = Counter()
    for row in assignments:
        tokens_by_source[row.source] += row.n_tokens * row.rate
    assert len(assignments) == len(rows)
    assert tokens_by_source == pytest.approx(
        {source: 30 * scale * size**0.7 for source, size in sizes.items()}, rel=0.005
    )


@pytest.mark.parametrize(("weights", "rate"), [(None, 1), ({"web": 1, "absent": 1}, 0)])
def test_unseen_source_falls_back_to_domain_rate_or_is_excluded(corpus, weights, rate):
    docs, classifier, _ = corpus

    result_df = fit_mixture(docs, classifier, None, weights).assign(
        docs.selectExpr("doc_id", "text", "'new' AS source")
    )

    assert result_df.selectExpr(
        "count(*)", "sum(n_tokens * rate) / sum(n_tokens)"
    ).first() == (1100, pytest.approx(rate))


def retained_token_fraction(rows):
    return sum(row.n_tokens * row.rate for row in rows) / sum(
        row.n_tokens for row in rows
    )


def test_tiny_or_null_source_is_fully_kept_and_barely_affects_retained_fraction(
    spark, corpus
):
    docs = corpus[0].filter("source IS NOT NULL")
    baseline_fraction = retained_token_fraction(
        fit_mixture(docs, corpus[1], max_rate=1.0).assign(docs).collect()
    )

    for source in ("tiny", None):
        extended_docs = docs.union(
            documents(spark, [(5000, "ab ba", source)], ", source string")
        )
        rows = (
            fit_mixture(extended_docs, corpus[1], max_rate=1.0)
            .assign(extended_docs)
            .collect()
        )

        assert retained_token_fraction(rows) == pytest.approx(
            baseline_fraction, abs=0.005
        )
        assert [(row.rate, row.copies) for row in rows if row.source == source] == [
            (1, 1)
        ]


def test_small_source_shortfall_is_redistributed_by_weight(spark, corpus):
    sizes = {"a": 1, "b": 22, "c": 100, "d": 100}
    docs = documents(
        spark,
        [(i, "ab " * sizes[name], name) for i, name in enumerate(sizes)],
        ", source string",
    )

    mixture = fit_mixture(
        docs,
        corpus[1],
        None,
        {"a": 1, "b": 1, "c": 1, "d": 2},
        budget=101,
        max_rate=1.0,
    )

    assert [
        row.n_tokens * row.rate for row in sorted(mixture.assign(docs).collect())
    ] == pytest.approx([1, 22, 26, 52])


def test_source_targets_take_precedence_over_conflicting_domain_targets(corpus):
    docs = (
        corpus[0]
        .filter("doc_id < 900")
        .selectExpr("doc_id", "text", "IF(text < 'c', 'forge', 'press') AS source")
    )

    mixture = fit_mixture(
        docs,
        corpus[1],
        {"code": 1, "law": 1, "news": 2},
        {"forge": 4, "press": 1},
        20_000,
        1.0,
    )

    assert mixture.totals()["expected"].to_pylist()[-2:] == pytest.approx(
        [16_000, 4000], rel=0.002
    )


def test_infeasible_target_reports_totals_capped_at_max_rate(corpus):
    docs, classifier, _ = corpus

    totals = (
        fit_mixture(docs, classifier, budget=10**7, max_rate=2, smoothing=1)
        .totals()
        .to_pydict()
    )

    assert totals["expected"] == pytest.approx(
        [2 * tokens for tokens in totals["available"]]
    )


@pytest.mark.parametrize("weights", [{"poetry": 1}, {"law": -1, "news": 2}, {"law": 0}])
def test_rejects_invalid_weights(corpus, weights):
    with pytest.raises(ValueError):
        fit_mixture(*corpus[:2], weights)


def test_handles_edge_case_rows(spark, corpus):
    rows = [
        (1, None, None),
        (2, "", "web"),
        (None, "ab ba", "web"),
        (3, "kl", None),
        (3, "kl", None),
    ]
    docs = documents(spark, [*rows, (4, " the" * 200_000, "books")], ", source string")

    assignments = (
        fit_mixture(docs, corpus[1], vocabulary=packing_vocabulary())
        .assign(docs)
        .collect()
    )

    rows_by_id = {row.doc_id: row for row in assignments}
    assert len(assignments) == 6 and all(
        row == rows_by_id[row.doc_id] and 0 <= row.rate <= 4 for row in assignments
    )
    assert [rows_by_id[doc_id].n_tokens for doc_id in (1, 2, 4)] == [1, 1, 200_001]


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a b", "web")]])
def test_empty_or_single_document_corpus_is_unchanged(spark, rows):
    docs = documents(spark, rows, ", source string")

    mixture = fit_mixture(docs, fit_domain_classifier(docs, labels(spark, [])))

    assert mixture.sample(docs).collect() == docs.collect()


def test_report_upsamples_low_resource_languages(spark, sample_store):
    rows = (
        mixing_rates(spark, sample_store)
        .join(table(spark, sample_store, "documents"), "doc_id")
        .collect()
    )

    original_tokens = sum(row.n_tokens * np.array(row.posteriors) for row in rows)
    mixed_tokens = sum(
        row.n_tokens * row.rate * np.array(row.posteriors) for row in rows
    )
    assert (
        len(rows) == 1000 and np.mean([row.domain == row.lang for row in rows]) > 0.95
    )
    assert mixed_tokens == pytest.approx(
        original_tokens.sum() * original_tokens**0.7 / (original_tokens**0.7).sum(),
        rel=0.005,
    )
