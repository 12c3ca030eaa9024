"""Predefined reports. Each runs one operator with its production settings on a full table in a corpus directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from railtally.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard,
    mixing,
    packing,
    pii,
    substring_dedup,
    token_files,
    toxicity,
    warc,
)
from railtally.llm.tokenizing import Vocabulary
from railtally.runtime import new_scratch_path

# DuckDB equivalents, under the same names, of the reports that can be expressed in SQL.
SQL_FOLDER = Path(__file__).parent / "sql"

# Holds out 25% of the documents from toxicity training for model evaluation.
HOLDOUT_PREDICATE = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.named("byte_bpe_50k.json", end_id=0, folder=tokenizer_dir)


def toxicity_model(spark: SparkSession, corpus_dir: str) -> toxicity.ToxicityModel:
    train_labels = table(spark, corpus_dir, "labels").filter(f"NOT {HOLDOUT_PREDICATE}")
    return toxicity.fit_toxicity(table(spark, corpus_dir, "documents"), train_labels)


def domain_classifier(spark: SparkSession, corpus_dir: str) -> mixing.DomainClassifier:
    """Train a domain classifier on documents labelled as high quality, using language as the domain."""
    documents = table(spark, corpus_dir, "documents")
    high_quality_labels = table(spark, corpus_dir, "labels").filter("quality = 1")
    domain_labels = documents.select("doc_id", "lang").join(
        high_quality_labels, "doc_id", "left_semi"
    )
    return mixing.fit_domain_classifier(documents, domain_labels, domain_col="lang")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's span count per core PII kind, a digest of the core spans, and the spans of all kinds."""

    def serialize(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    core_kinds = tuple(recognizer.kind for recognizer in pii.CORE_RECOGNIZERS)
    return pii.find_personal_data(
        table(spark, corpus_dir, "documents"), output_col="found"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in core_kinds
        ),
        f"sha2({serialize(f'filter(found, span -> span.kind IN {core_kinds})')}, 256) AS base_sha256",
        f"{serialize('found')} AS spans",
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return exact_dedup.exact_duplicates(table(spark, corpus_dir, "documents")).drop(
        "text_key"
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a packed 1,024-token sequence and the checksum of its token ids."""
    return packing.pack_documents(
        table(spark, corpus_dir, "documents"), packing_vocabulary(tokenizer_dir)
    ).drop("ids")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at the default and per-language thresholds."""
    scored = toxicity_model(spark, corpus_dir).score(
        table(spark, corpus_dir, "documents")
    )
    predicted = f"int(score >= {toxicity.DEFAULT_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def token_file_contents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip the documents through token files and return each document's stream offset and checksum."""
    vocabulary = Vocabulary.named("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        table(spark, corpus_dir, "documents"), vocabulary, output_dir
    )
    return token_files.read_token_files(spark, output_dir).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each page's payload length, digest and revisit target."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(warc.page_chunks(table(spark, corpus_dir, "pages")), output_dir)
    return warc.describe_records(warc.read_archives(spark, output_dir)).drop("url")


def mixing_rates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document domain posteriors, and the sampling rate and copy count that balance domains and sources."""
    documents = table(spark, corpus_dir, "documents")
    return mixing.fit_mixture(documents, domain_classifier(spark, corpus_dir)).assign(
        documents
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    documents = table(spark, corpus_dir, "documents")
    return jaccard.near_duplicates(documents, shingle_words=4, threshold=0.85).drop(
        "text_key"
    )


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95, its connected component, and whether it is retained."""
    return embedding_dedup.embedding_duplicates(table(spark, corpus_dir, "embeddings"))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-word windows and a digest of the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        table(spark, corpus_dir, "documents")
    )
    return deduplicated.selectExpr(
        "* EXCEPT (kept_text)", "sha2(kept_text, 256) AS kept_sha256"
    )
