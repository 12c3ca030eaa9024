"""Corpus pipeline: toxicity filtering, exact and near deduplication, source mixing and sequence packing.

``sf_dir`` is a corpus directory containing ``documents.parquet`` and ``labels.parquet``. The classifiers are trained on
its labelled documents, and each stage is applied to the DataFrame passed to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.llm import exact_dedup, jaccard, mixing, packing, queries
from railtally.llm.frames import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Each row is scored independently on its full text. Null text is treated as empty, and a null language uses the
    default threshold. All input columns are preserved regardless of name, and empty input returns an empty result.
    """
    return queries.toxicity_model(spark, sf_dir).drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on their full text, ignoring whitespace differences and keeping the smallest id.

    Null and empty texts are treated as equal, null ids sort last, and identical rows are reduced to one. All input
    columns are preserved regardless of name, and empty input returns an empty result.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster.

    Clusters are connected components over full texts; texts without words are never clustered. Null ids sort last, and
    identical rows are reduced to one. All input columns are preserved regardless of name, and empty input returns an
    empty result.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and domains towards smoothed target weights, without reintroducing duplicates.

    A source that is too small for its target is kept in full, and the shortfall is redistributed to the others.

    Null text counts as zero tokens, long text is not truncated, and null sources share one target. Identical rows are
    kept or dropped together. All input columns are preserved regardless of name, and empty input returns an empty
    result.
    """
    return mixing.fit_mixture(
        docs, queries.domain_classifier(spark, sf_dir), max_rate=1.0
    ).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the chunks with their positions and token ids.

    Null or empty text yields only the EOS token, and long text spans several sequences. Duplicate rows and null ids are
    packed like any other row. Extra columns are ignored, and empty input returns no chunks.
    """
    return packing.pack_documents(docs, queries.packing_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result in the shared directory as input to the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
