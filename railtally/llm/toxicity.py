"""Toxicity scores from a convolutional text classifier, with a rejection threshold calibrated for each language.

The network is trained on a bounded sample of the labelled documents, and the rest are held out to calibrate the
thresholds. Inference is a single pass over the corpus without a shuffle, and each score depends only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, expr, lit, struct

from railtally.functions.expressions import quoted
from railtally.llm.frames import (
    fit_on_executor,
    select_id_and_text,
    labelled_sample,
    ship_package,
    materialize,
    text_of,
)
from railtally.llm.text_cnn import TextCnn
from railtally.runtime import broadcast_if_small

MAX_TRAINING_ROWS = 16_000
MAX_TRAINING_BYTES = 48 * 1024**2
# Also the false positive cost. A false negative costs 1 minus this, so the threshold is optimal for calibrated scores.
DEFAULT_THRESHOLD = 0.3
# One fold is always held out from training, so that even small labelled datasets leave examples for calibration.
CALIBRATION_FOLDS = 5

_THRESHOLD_STEPS = 100
# L1 penalty per unit of threshold shift. Regularizes languages with few examples towards the default.
_THRESHOLD_SHIFT_PENALTY = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A trained fixed-size network and a lookup table of ``lang`` and ``threshold``."""

    network: Broadcast[TextCnn]
    thresholds: DataFrame

    def score(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Add ``score`` (0 to 1), the language's ``threshold``, and ``rejected`` (``score >= threshold``).

        Null text is scored as empty, and long text is not truncated. Null or unknown languages use the default
        threshold. Rows are scored independently, so duplicates get the same result and empty input gives empty
        output. Existing columns with these three names are replaced; all others pass through.
        """
        joined, threshold = self._with_threshold(docs, lang_col)
        other_cols = [
            docs[quoted(name)]
            for name in docs.columns
            if name.lower() not in ("score", "threshold")
        ]
        score = _score(self.network, docs, text_col)
        scored = joined.select(
            *other_cols, score.alias("score"), threshold.alias("threshold")
        )
        return scored.withColumn("rejected", expr("score >= threshold"))

    def drop_rejected(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Filter out the rows that ``score`` would reject, preserving the schema of ``docs``."""
        joined, threshold = self._with_threshold(docs, lang_col)
        return joined.filter(_score(self.network, docs, text_col) < threshold).select(
            docs["*"]
        )

    def _with_threshold(
        self, docs: DataFrame, lang_col: str
    ) -> tuple[DataFrame, Column]:
        lookup = broadcast_if_small(
            self.thresholds.select(struct("lang", "threshold").alias("calibrated"))
        )
        joined = docs.join(
            lookup, docs[lang_col].cast("string") == lookup["calibrated.lang"], "left"
        )
        return joined, coalesce(lookup["calibrated.threshold"], lit(DEFAULT_THRESHOLD))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on documents joined by id to 0/1 ``labels``, capping the training sample by rows and bytes.

    Null labels and labels with a null or unmatched id are ignored. An id is toxic if any of its labels is positive.
    Unless both classes are present, all texts get the same score. With no examples, nothing is rejected.
    """
    targets = labels.select(
        labels[id_col].cast("long").alias("doc_id"),
        labels[label_col].cast("boolean").alias("label"),
    )
    targets = materialize(
        targets.dropna().groupBy("doc_id").agg(F.max("label").alias("label")), "labels"
    )
    trainable = targets.filter(
        f"pmod(xxhash64('calibration', doc_id), {CALIBRATION_FOLDS}) != 0"
    )
    sample = labelled_sample(
        select_id_and_text(docs, id_col, text_col),
        trainable,
        max_training_rows,
        max_training_bytes,
    )
    network = fit_on_executor(
        sample,
        lambda texts, toxic: TextCnn.fit(texts, toxic.to_numpy(zero_copy_only=False)),
    )
    network = docs.sparkSession.sparkContext.broadcast(network)

    holdout = broadcast_if_small(
        targets.join(broadcast(sample.select("doc_id")), "doc_id", "left_anti"),
        targets.count(),
    )
    examples = docs.select(
        docs[id_col].cast("long"), docs[text_col], docs[lang_col].cast("string")
    )
    examples = (
        examples.toDF("doc_id", "text", "lang")
        .filter("lang IS NOT NULL")
        .join(holdout, "doc_id")
    )
    scored = examples.select(
        "lang", "label", _score(network, examples, "text").alias("score")
    )
    return ToxicityModel(
        network, materialize(calibrate_thresholds(scored), "thresholds")
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the minimum-cost threshold per language, given ``lang``, ``score`` and boolean ``label`` columns."""
    histogram = scored.groupBy(
        "lang", expr(f"int(score * {_THRESHOLD_STEPS}) AS step")
    ).agg(expr("count_if(label) AS toxic"), expr("count_if(NOT label) AS clean"))
    error_cost = f"IF(bar.step >= cut, {DEFAULT_THRESHOLD} * bar.clean, (1 - {DEFAULT_THRESHOLD}) * bar.toxic)"
    shift_penalty = f"{_THRESHOLD_SHIFT_PENALTY} * abs(cut / {_THRESHOLD_STEPS} - {DEFAULT_THRESHOLD})"
    cost = f"aggregate(bars, {shift_penalty}, (total, bar) -> total + {error_cost})"
    optimum = f"array_min(transform(sequence(1, {_THRESHOLD_STEPS - 1}), cut -> struct({cost} AS cost, cut AS cut)))"
    by_language = histogram.groupBy("lang").agg(
        expr("collect_list(struct(step, toxic, clean)) AS bars")
    )
    return by_language.selectExpr(
        "lang", f"{optimum}.cut / {_THRESHOLD_STEPS} AS threshold"
    )


def _score(network: Broadcast[TextCnn], docs: DataFrame, text_col: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.scores(texts), pa.float64())

    ship_package(docs.sparkSession)
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each expression that uses the score.
    return arrow_udf(score_batch, "double").asNondeterministic()(
        text_of(docs, text_col)
    )
