"""Fit sampling rates that reweight a corpus to a target mixture, given probabilistic domain assignments.

A classifier trained on a labelled table predicts each document's domain posteriors. Together with its source, these
form its membership vector ``m``. A document with ``n`` tokens sampled at rate ``r`` adds ``n * r * m`` to the expected
token totals. The rates minimise the weighted squared error of those totals, subject to ``0 <= r <= max_rate``.

The solver is accelerated projected gradient descent, with one pass over the memberships per step. An update depends on
other documents only through a small per-domain vector and one scalar for the document's source. Rates are therefore
not stored: each task recomputes them by replaying the steps for its own documents. The number of sources is unbounded,
since their totals, targets and steps stay in a DataFrame that is joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from railtally.llm.frames import (
    BatchIterator,
    fit_on_executor,
    select_id_and_text,
    labelled_sample,
    map_batches,
    ship_package,
    materialize,
    text_of,
)
from railtally.llm.text_cnn import Adam
from railtally.llm.tokenizing import Vocabulary
from railtally.llm.words import LOWER_CASE, TokenizedTexts, iter_text_slices
from railtally.operators.relational import create_local_df
from railtally.runtime import broadcast_if_small

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 24 * 1024**2
FEATURES = 2048
# Default weights are the natural token shares raised to this power, which upsamples small domains and sources.
SMOOTHING = 0.7
MAX_RATE = 4.0
MAX_STEPS = 60
TOLERANCE = 0.002

# Allocate only this fraction of a domain's token capacity, since memberships overlap.
_HEADROOM = 0.95
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed word frequencies."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, words: TokenizedTexts) -> np.ndarray:
        return _softmax(_extract_features(words) @ self.weights)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
) -> DomainClassifier:
    """Train a domain classifier on a sample of documents joined to ``labels`` by id, within the row and byte limits.

    Null labels are ignored. If an id has several labels, the first in sort order is used. With no labelled documents,
    the classifier has a single domain.
    """
    doc_labels = labels.select(
        labels[id_col].cast("long").alias("doc_id"),
        labels[domain_col].cast("string").alias("label"),
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    )
    sample = labelled_sample(
        select_id_and_text(docs, id_col, text_col),
        doc_labels,
        max_training_rows,
        max_training_bytes,
    )
    return fit_on_executor(sample, _fit_softmax)


def _fit_softmax(texts: pa.Array, labels: pa.Array) -> DomainClassifier:
    if not len(texts):
        return DomainClassifier(("all",), np.zeros((FEATURES + 1, 1), np.float32))
    features = np.concatenate(
        [
            _extract_features(TokenizedTexts.of(texts[chunk], LOWER_CASE))
            for chunk in _batch_slices(texts)
        ]
    )
    domains, label_ids = np.unique(labels.to_pylist(), return_inverse=True)
    weights = np.zeros((FEATURES + 1, len(domains)), np.float32)
    optimizer = Adam(weights)
    rng = np.random.default_rng(0)
    for step, batch in enumerate(
        rng.integers(len(label_ids), size=(_TRAINING_STEPS, 256))
    ):
        errors = _softmax(features[batch] @ weights)
        errors[np.arange(len(batch)), label_ids[batch]] -= 1
        optimizer.step(
            0.1 * (1 - step / _TRAINING_STEPS), features[batch].T @ errors / len(batch)
        )
    return DomainClassifier(tuple(domains.tolist()), weights)


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent state shared by all sources: the initial rate and each step's per-domain update vector."""

    max_rate: float
    start_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(
        self, posteriors: np.ndarray, source_steps: pa.Array, fixed_rates: pa.Array
    ) -> pa.Array:
        """Compute rates by replaying each step: apply momentum, take a gradient step and clip to ``[0, max_rate]``."""
        rates = prev_rates = np.full(len(posteriors), self.start_rate, float)
        for iteration, (domain_step, source_step) in enumerate(
            zip(self.steps, _to_matrix(source_steps, len(self.steps)).T)
        ):
            lookahead = rates + _momentum(iteration) * (rates - prev_rates)
            rates, prev_rates = (
                np.clip(
                    lookahead - posteriors @ domain_step - source_step, 0, self.max_rate
                ),
                rates,
            )
        return fixed_rates.fill_null(pa.array(rates))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as the descent steps that reproduce them. The arrays hold token totals by domain.

    ``sources`` has one row per ``source``, including null, with the same totals, the per-source ``steps``, and a
    ``fixed_rate`` if the target fully determines the rate. ``unseen_rate`` is the fixed rate, if any, for sources
    missing from that table.
    """

    classifier: DomainClassifier
    vocabulary: Vocabulary | None
    sources: DataFrame
    n_sources: int
    name_bytes: int
    descent: _DescentState
    available: np.ndarray
    target: np.ndarray
    planned: np.ndarray
    expected: np.ndarray
    unseen_rate: float | None = None

    def totals(self) -> pa.Table:
        """Return the available, target, planned and expected token counts for each domain and source.

        ``planned`` is the target after redistributing shortfalls, so it reveals infeasible targets. This collects one
        row per source to the driver; read ``sources`` instead if there are very many.
        """
        metrics = ("available", "target", "planned", "expected")
        domains = self.classifier.domains
        sources = self.sources.select("source", *metrics).toArrow().sort_by("source")
        return pa.table(
            {
                "kind": ["domain"] * len(domains) + ["source"] * len(sources),
                "name": [*domains, *sources["source"].to_pylist()],
                **{
                    metric: np.append(getattr(self, metric), sources[metric])
                    for metric in metrics
                },
            }
        )

    def assign(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> DataFrame:
        """Assign a sampling rate and copy count to each row.

        Returns ``doc_id``, ``source``, ``n_tokens``, the most likely ``domain``, ``posteriors`` in the classifier's
        domain order, ``rate``, and ``copies``, which is the stochastically rounded rate.

        Null text is treated as empty, and long texts are not truncated. Null is treated as a separate source. For a
        given seed, rounding depends only on id and text, so duplicate rows are each counted and get identical results.
        Ids may be null. Other columns are ignored, and empty input returns no rows.
        """
        with_rates = self._rated(docs, docs[id_col], seed, id_col, text_col, source_col)
        return with_rates.selectExpr(
            "row AS doc_id", "source", "rated.*", "floor(rated.rate + draw) AS copies"
        )

    def sample(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> DataFrame:
        """Resample the corpus, repeating each row by its ``copies`` from ``assign`` and preserving the input columns."""
        with_rates = self._rated(
            docs, struct(docs["*"]), seed, id_col, text_col, source_col
        )
        return with_rates.selectExpr(
            "row", "explode(array_repeat(0, int(floor(rated.rate + draw))))"
        ).select("row.*")

    def _rated(
        self,
        docs: DataFrame,
        row: Column,
        seed: int,
        id_col: str,
        text_col: str,
        source_col: str,
    ) -> DataFrame:
        classifier = self.classifier
        vocabulary = self.vocabulary
        descent = self.descent

        def score_texts(
            texts: pa.Array, source_steps: pa.Array, fixed_rates: pa.Array
        ) -> pa.Array:
            annotations = pa.concat_batches(
                _annotate_texts(texts, classifier, vocabulary)
            )
            posteriors = _to_matrix(annotations["posteriors"], len(classifier.domains))
            predicted_domains = pa.array(classifier.domains).take(
                posteriors.argmax(axis=1)
            )
            rates = descent.rates(posteriors, source_steps, fixed_rates)
            columns = [
                annotations["n_tokens"],
                predicted_domains,
                annotations["posteriors"],
                rates,
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_tokens", "domain", "posteriors", "rate"]
            )

        ship_package(docs.sparkSession)
        score_udf = arrow_udf(
            score_texts,
            "n_tokens long, domain string, posteriors array<double>, rate double",
        )
        joined, *rate_inputs = self._joined(
            docs, source := docs[source_col].cast("string")
        )
        columns = [
            row,
            source,
            score_udf(text_of(docs, text_col), *rate_inputs),
            _uniform_hash(docs, seed, id_col, text_col),
        ]
        return joined.select(columns).toDF("row", "source", "rated", "draw")

    def _joined(
        self, df: DataFrame, source: Column
    ) -> tuple[DataFrame, Column, Column]:
        """Left-join ``df`` to the sources and return the result with its source steps and fixed rate columns."""
        lookup = self.sources.selectExpr(
            "source AS name", "steps AS source_steps", "fixed_rate AS source_rate"
        )
        size_bytes = self.name_bytes + 8 * len(self.descent.steps) * self.n_sources
        return (
            df.join(
                broadcast_if_small(lookup, self.n_sources, size_bytes),
                source.eqNullSafe(lookup["name"]),
                "left",
            ),
            coalesce(
                lookup["source_steps"], array_repeat(lit(0.0), len(self.descent.steps))
            ),
            when(lookup["source_steps"].isNull(), self.unseen_rate).otherwise(
                lookup["source_rate"]
            ),
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float] | None = None,
    source_weights: Mapping[str, float] | None = None,
    budget: float | None = None,
    max_rate: float = MAX_RATE,
    smoothing: float = SMOOTHING,
    vocabulary: Vocabulary | None = None,
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Fit sampling rates over all documents so the expected token ``budget`` follows the domain and source weights.

    Names omitted from explicit weights get zero weight. Weights default to the natural shares raised to ``smoothing``.
    A source that cannot meet its target is sampled entirely at ``max_rate``, and its shortfall is redistributed to the
    others by weight. Domain shortfalls are redistributed the same way. If the two conflict, source totals take priority.

    The budget defaults to the corpus size. It is reduced if sampling at ``max_rate`` could not reach it, counting each
    domain's tokens only up to its target share of the corpus. The default is independent of the sources, and a scarce
    domain lowers it only through its own shortfall. Tokens are words unless a ``vocabulary`` is given. A corpus with
    no tokens keeps a rate of 1.
    """
    memberships = _annotate_documents(
        docs, classifier, vocabulary, text_col, source_col
    )
    n_domains = len(classifier.domains)
    sources = _weighted_sources(memberships, n_domains, source_weights, smoothing)
    sums = [
        F.sum(octet_length("source")),
        F.sum("weight"),
        _vector_sum("available", "mean", n_domains),
    ]
    n_sources, name_bytes, total_weight, available = sources.agg(
        count("*"), *sums
    ).first()
    available = np.array(available)
    source_stats = (n_sources, name_bytes or 0)
    if not (total_tokens := float(available.sum())):
        sources = sources.withColumns(
            dict.fromkeys(["target", "planned", "expected"], lit(0.0))
        )
        descent = _DescentState(max_rate, min(1.0, max_rate))
        sources = sources.withColumn("fixed_rate", lit(None).cast("double"))
        return Mixture(
            classifier,
            vocabulary,
            sources,
            *source_stats,
            descent,
            available,
            available,
            available,
            available,
        )

    shares = _normalize_weights(
        classifier.domains, domain_weights, available, smoothing
    )
    if budget is None:
        budget = min(
            total_tokens,
            _HEADROOM
            * max_rate
            * float(np.minimum(available, total_tokens * shares).sum()),
        )
    sources = sources.withColumn("target", col("weight") / total_weight * budget)
    feasible_budget = min(budget, max_rate * float(available[shares > 0].sum()))
    unseen_rate = None if source_weights is None else 0.0
    sources = _allocate_source_budgets(sources, feasible_budget, max_rate, unseen_rate)
    planned = _allocate_domain_budgets(sources, shares, max_rate)
    descent = _DescentState(max_rate, min(budget / total_tokens, max_rate))
    totals = available, budget * shares, planned, descent.start_rate * available
    return _optimize_rates(
        Mixture(
            classifier,
            vocabulary,
            sources,
            *source_stats,
            descent,
            *totals,
            unseen_rate,
        ),
        memberships,
    )


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_rate: float, zero_weight_rate: float | None
) -> DataFrame:
    """Allocate the budget by weight as ``planned`` tokens. Capped or excluded sources get a ``fixed_rate``.

    Each pass redistributes the shortfall of capped sources to the others, until no more sources reach capacity.
    """
    capacity = col("available") * max_rate
    weight = col("weight")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * scale * (1 + 1e-9)
        sums = (
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_tokens, uncapped_weight = (
            sources.filter(weight > 0).agg(*sums).first()
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (budget - capped_tokens) / uncapped_weight)
        prev_n_capped = n_capped
    fixed_rate = when(weight == 0, zero_weight_rate).when(is_capped, float(max_rate))
    return sources.withColumns(
        {"planned": least(capacity, weight * scale), "fixed_rate": fixed_rate}
    )


def _allocate_domain_budgets(
    sources: DataFrame, shares: np.ndarray, max_rate: float
) -> np.ndarray:
    """Allocate the sources' planned tokens to domains by ``shares``.

    Fixed-rate sources set each domain's lower bound, and the upper bound adds the capacity of the remaining sources.
    """
    factors = "available * fixed_rate", "IF(fixed_rate IS NULL, available, 0)"
    budget, *sums = sources.agg(
        F.sum("planned"),
        *(_vector_sum(factor, "mean", len(shares)) for factor in factors),
    ).first()
    (lower, adjustable), has_weight = np.array(sums), shares > 0
    if not adjustable[has_weight].any():
        return lower
    upper = lower + adjustable * max(
        _HEADROOM * max_rate, (budget - lower.sum()) / adjustable[has_weight].sum()
    )
    # The total is piecewise linear in the scale, with a breakpoint wherever a domain reaches one of its bounds.
    breakpoints = np.sort(
        np.array([lower, upper])[:, has_weight] / shares[has_weight], axis=None
    )
    scale = np.interp(
        budget,
        np.clip(breakpoints[:, None] * shares, lower, upper).sum(axis=1),
        breakpoints,
    )
    return np.clip(scale * shares, lower, upper)


def _optimize_rates(mixture: Mixture, memberships: DataFrame) -> Mixture:
    """Run gradient descent until every domain and source reaches its planned tokens or the totals stop changing.

    Weighting the squared errors by the inverse membership overlap makes 1 the right step size in every direction.
    Sources are disjoint, so they can be eliminated from that system. This leaves the within-source scatter matrix of
    the posteriors for the domains. Each source's step is then derived from the domain step and its own totals.
    """
    n_domains = len(mixture.planned)
    target = mixture.planned
    natural_shares = mixture.available / mixture.available.sum()
    preconditioner = _inverse_scatter(mixture, memberships)
    abs_tol = TOLERANCE * np.maximum(target, target.sum() / 1000)
    initial_tokens = col("available") * coalesce(
        "fixed_rate", lit(mixture.descent.start_rate)
    )
    sources = mixture.sources.withColumns(
        {"expected": initial_tokens, "before": initial_tokens}
    )
    sources = sources.withColumn(
        "by_domain", expr("transform(mean, share -> share * expected)")
    )
    prev_expected = None
    for iteration in range(2 * MAX_STEPS + 1):
        lookahead = f"expected + {_momentum(iteration)}D * (expected - before)"
        sources = sources.withColumn("excess", expr(f"{lookahead} - planned"))
        *vectors, n_off_target, n_changed = sources.agg(
            _vector_sum("1", "by_domain", n_domains),
            _vector_sum("excess", "mean", n_domains),
            expr(f"count_if(abs(expected - planned) > {TOLERANCE}D * planned)"),
            expr(f"count_if(abs(expected - before) > {TOLERANCE}D * planned / 20)"),
        ).first()
        expected, source_excess = np.array(vectors)
        delta = expected - prev_expected if iteration else np.zeros(n_domains)
        if iteration == MAX_STEPS or (
            iteration and not n_changed and (abs(delta) <= abs_tol / 20).all()
        ):
            # Infeasible domain targets bias the source totals, so the final steps fit only the sources.
            preconditioner = np.zeros_like(preconditioner)
        domains_done = (
            not preconditioner.any() or (abs(expected - target) <= abs_tol).all()
        )
        if (domains_done and not n_off_target) or iteration == 2 * MAX_STEPS:
            break
        domain_step = preconditioner @ (
            expected + _momentum(iteration) * delta - target - source_excess
        )
        # A constant offset cancels out. Centre the step so an average document from an unseen source keeps its rate.
        domain_step -= natural_shares @ domain_step
        domain_term = " + ".join(
            f"mean[{i}] * {value!r}D" for i, value in enumerate(domain_step.tolist())
        )
        source_step = expr(
            f"coalesce(try_divide(excess, available), 0) - ({domain_term})"
        )
        descent = replace(mixture.descent, steps=(*mixture.descent.steps, domain_step))
        mixture = replace(
            mixture,
            descent=descent,
            sources=sources.withColumn("steps", array_append("steps", source_step)),
        )
        sources = _with_expected_tokens(mixture, memberships)
        prev_expected = expected
    return replace(mixture, sources=sources, expected=expected)


def _annotate_texts(
    texts: pa.Array, classifier: DomainClassifier, vocabulary: Vocabulary | None
) -> BatchIterator:
    """Yield record batches with each text's ``n_tokens`` and ``posteriors``."""
    for chunk in _batch_slices(texts):
        words = TokenizedTexts.of(texts[chunk], LOWER_CASE)
        n_tokens = (
            np.diff(vocabulary.encode(texts[chunk])[1]) if vocabulary else words.counts
        )
        posteriors = classifier.posteriors(words)
        posterior_lists = pa.FixedSizeListArray.from_arrays(
            posteriors.ravel(), posteriors.shape[1]
        )
        yield pa.record_batch(
            {
                "n_tokens": n_tokens,
                "posteriors": posterior_lists.cast(pa.list_(pa.float64())),
            }
        )


def _annotate_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    vocabulary: Vocabulary | None,
    text_col: str,
    source_col: str,
) -> DataFrame:
    def annotate_batches(batches: BatchIterator) -> BatchIterator:
        for batch in filter(len, batches):
            annotations = pa.concat_batches(
                _annotate_texts(batch["text"], classifier, vocabulary)
            )
            yield annotations.append_column("source", batch["source"])

    df = docs.select(
        text_of(docs, text_col).alias("text"),
        docs[source_col].cast("string").alias("source"),
    )
    return materialize(
        map_batches(
            df,
            annotate_batches,
            "n_tokens long, posteriors array<double>, source string",
        ),
        "memberships",
    )


def _weighted_sources(
    memberships: DataFrame,
    n_domains: int,
    weights: Mapping[str, float] | None,
    smoothing: float,
) -> DataFrame:
    """Return one row per source with its ``available`` tokens, ``mean`` posteriors, ``weight`` and empty ``steps``."""
    sums = F.sum("n_tokens").alias("tokens"), _vector_sum(
        "n_tokens", "posteriors", n_domains
    ).alias("by_domain")
    sources = memberships.groupBy("source").agg(*sums)
    if weights is None:
        sources = sources.withColumn(
            "weight", when(col("tokens") > 0, F.pow("tokens", float(smoothing)))
        )
    else:
        source_weights = list(
            zip(
                weights,
                _normalize_weights(
                    tuple(weights), weights, np.empty(0), smoothing
                ).tolist(),
            )
        )
        source_weights = create_local_df(
            memberships.sparkSession, source_weights, "source string, weight double"
        )
        sources = sources.join(source_weights, "source", "full")
    means = ", ".join(
        f"coalesce(try_divide(by_domain[{i}], tokens), 0D)" for i in range(n_domains)
    )
    columns = (
        "coalesce(tokens, 0D) AS available",
        f"array({means}) AS mean",
        "coalesce(weight, 0D) AS weight",
    )
    return materialize(
        sources.selectExpr(
            "source", *columns, "CAST(array() AS array<double>) AS steps"
        ),
        "sources",
    )


def _inverse_scatter(mixture: Mixture, memberships: DataFrame) -> np.ndarray:
    """Return the pseudo-inverse of the posteriors' within-source scatter matrix, excluding fixed-rate sources."""
    n_domains = len(mixture.available)

    def accumulate_scatter(batches: BatchIterator) -> BatchIterator:
        scatter = np.zeros((n_domains, n_domains))
        for batch in batches:
            centred = _to_matrix(batch["posteriors"], n_domains) - _to_matrix(
                batch["mean"], n_domains
            )
            scatter += (centred.T * batch["n_tokens"].to_numpy()) @ centred
        yield pa.record_batch(
            {"cell": np.arange(n_domains**2), "part": scatter.ravel()}
        )

    means = mixture.sources.filter("fixed_rate IS NULL").selectExpr(
        "source AS name", "mean"
    )
    means = broadcast_if_small(
        means, mixture.n_sources, mixture.name_bytes + 8 * n_domains * mixture.n_sources
    )
    joined = memberships.join(means, expr("source <=> name")).select(
        "n_tokens", "posteriors", "mean"
    )
    sums = dict(
        map_batches(joined, accumulate_scatter, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .collect()
    )
    eigvals, eigvecs = np.linalg.eigh(
        np.reshape(
            [sums.get(cell, 0.0) for cell in range(n_domains**2)],
            (n_domains, n_domains),
        )
    )
    # Scale the cutoff by corpus size, since the whole matrix is rounding noise if every source is homogeneous.
    is_significant = eigvals > 1e-7 * mixture.available.sum()
    return (eigvecs[:, is_significant] / eigvals[is_significant]) @ eigvecs[
        :, is_significant
    ].T


def _with_expected_tokens(mixture: Mixture, memberships: DataFrame) -> DataFrame:
    """Update each source's ``expected`` and ``by_domain`` tokens for the latest step; ``before`` keeps the old total."""
    descent = mixture.descent
    n_domains = len(mixture.available)

    def compute_rates(
        posteriors: pa.Array, source_steps: pa.Array, fixed_rates: pa.Array
    ) -> pa.Array:
        return descent.rates(
            _to_matrix(posteriors, n_domains), source_steps, fixed_rates
        )

    joined, *rate_inputs = mixture._joined(memberships, memberships["source"])
    with_tokens = joined.withColumn(
        "tokens",
        col("n_tokens")
        * arrow_udf(compute_rates, "double")("posteriors", *rate_inputs),
    )
    sums = F.sum("tokens").alias("expected"), _vector_sum(
        "tokens", "posteriors", n_domains
    ).alias("by_domain")
    sums = with_tokens.groupBy(col("source").alias("summed")).agg(*sums)
    sources = mixture.sources.drop("before", "by_domain").withColumnRenamed(
        "expected", "before"
    )
    sources = sources.join(sums, expr("source <=> summed"), "left")
    return materialize(sources.drop("summed").fillna(0, "expected"), "sources")


def _vector_sum(factor: str, vector_col: str, width: int) -> Column:
    sums = ", ".join(
        f"coalesce(sum({factor} * {vector_col}[{i}]), 0D)" for i in range(width)
    )
    return expr(f"array({sums})")


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def _normalize_weights(
    names: tuple,
    weights: Mapping[str, float] | None,
    available: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    if weights is None:
        values = np.where(available > 0, available**smoothing, 0)
    elif unknown := weights.keys() - set(names):
        raise ValueError(f"The classifier does not know the domains {sorted(unknown)}.")
    else:
        values = np.array([weights.get(name, 0) for name in names], float)
    if values.min() < 0 or not values.any():
        raise ValueError("Weights must not be negative, and not all zero.")
    return values / values.sum()


def _momentum(iteration: int) -> float:
    return max(iteration - 1, 0) / (iteration + 2)


def _uniform_hash(docs: DataFrame, seed: int, id_col: str, text_col: str) -> Column:
    return pmod(
        xxhash64(lit(f"mix {seed}"), docs[id_col], text_of(docs, text_col)), 1 << 40
    ) / (1 << 40)


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice texts into small batches, since each needs a dense feature vector regardless of its length."""
    return iter_text_slices(texts, max_rows=512)


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return the square root of each text's relative word frequency per hash bucket, plus a bias term."""
    flat_indices = words.owners() * (FEATURES + 1) + (
        words.hashes() & (FEATURES - 1)
    ).astype(np.int64)
    counts = np.bincount(
        flat_indices, minlength=len(words.counts) * (FEATURES + 1)
    ).reshape(-1, FEATURES + 1)
    features = np.sqrt(
        counts.astype(np.float32) / words.counts.clip(min=1).astype(np.float32)[:, None]
    )
    features[:, -1] = 1
    return features


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
