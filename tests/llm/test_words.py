"""Test word splitting, hashing, tokenization, sampling and connected components against naive implementations."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from railtally.llm.components import connected_components
from railtally.llm.frames import labelled_sample
from railtally.llm.tokenizing import Vocabulary
from railtally.llm.words import TokenizedTexts, iter_text_slices, hash_ngrams
from railtally.operators.relational import create_local_df
from tests.llm.corpora import random_text, smallest_reachable, split_words


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab\x00é \n", max_size=40), max_size=6), st.integers(1, 7))
def test_ngram_hashes_match_iff_words_match(texts, length):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    word_lists = [split_words(text) for text in texts]
    ngrams = [
        tuple(words[i : i + length])
        for words in word_lists
        for i in range(len(words) - length + 1)
    ]

    hashes = hash_ngrams(tokenized.hashes(), length)[
        tokenized.window_fits(length)
    ].tolist()

    assert tokenized.joined(tokenized.lengths > 0).to_pylist() == [
        " ".join(words) for words in word_lists
    ]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]

    assert len(set(TokenizedTexts.of(pa.array(variants)).hashes().tolist())) == 100


def test_slices_cover_all_texts_and_isolate_oversized_text():
    slices = iter_text_slices(
        pa.array(["aa", "bb", "c" * 9, "", "", "", "d"]), max_bytes=4, max_rows=3
    )

    assert [(text_slice.start, text_slice.stop) for text_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(
    name, special_as_text, monkeypatch
):
    monkeypatch.setattr("railtally.llm.tokenizing.MAX_CACHED_BYTES", 20_000)
    vocabulary = Vocabulary(Vocabulary.named(name, 0).path, 7, special_as_text)
    tokenizer = Tokenizer.from_file(vocabulary.path)
    rng = Random(1)
    tokenizer.encode_special_tokens = special_as_text
    fragments = [
        *"   \n\n\t\r.,'!1é×÷ßİΣ中😀\x85\xa0 　́\x1c\x00",
        "the",
        "Word",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]

    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ] + [random_text(rng, 900)]
        ids, offsets = vocabulary.encode(pa.array(texts))

        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_cross_word_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "two words": 1}, "?")).save(
        str(tmp_path / "phrases.json")
    )

    ids, _ = Vocabulary(str(tmp_path / "phrases.json"), 9).encode(
        pa.array(["two words", ""])
    )

    assert ids.tolist() == [1, 9, 9]


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "expected"),
    [(40, 10**6, 40), (40, 100, 20), (9000, 10**6, 2500)],
)
def test_training_sample_selects_lowest_hashes_within_row_and_byte_limits(
    spark, max_rows, max_bytes, expected
):
    texts = spark.range(0, 5000, 2).selectExpr("id AS doc_id", "'fives' AS text")
    labels = spark.range(5000).selectExpr("id AS doc_id", "1 AS label")

    sample = labelled_sample(texts, labels, max_rows, max_bytes)

    lowest_hash_rows = (
        texts.selectExpr("doc_id", "xxhash64(doc_id) AS lot")
        .orderBy("lot")
        .take(expected)
    )
    assert sorted(row.doc_id for row in sample.collect()) == sorted(
        row.doc_id for row in lowest_hash_rows
    )


@pytest.mark.parametrize("edges_at_once", [3, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_at_once):
    rng = Random(2)
    chain = rng.sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((150, node) for node in range(100, 151))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    roots = connected_components(
        create_local_df(spark, edges, "a long, b long").repartition(3), edges_at_once
    )

    expected = smallest_reachable(range(-20, 300), edges)
    assert sorted(roots.collect()) == [
        (node, root) for node, root in expected.items() if node != root
    ]
