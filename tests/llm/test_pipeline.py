"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from railtally.llm.queries import table
from tests.llm.corpora import documents, random_text

STAGES = dict(corpus_pipeline.STAGES)
EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, sample_store, monkeypatch):
    input_ids_by_stage = {}
    source_df = table(spark, sample_store, "documents")

    def make_stage_spy(name: str):
        def spy_stage(spark, docs, data_dir):
            assert docs.dtypes == source_df.dtypes and docs.inputFiles()
            input_ids_by_stage[name] = sorted(
                row.doc_id for row in docs.select("doc_id").collect()
            )
            return STAGES[name](spark, docs, data_dir)

        return name, spy_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage_spy(name) for name in STAGES]
    )

    pieces_df = corpus_pipeline.run(spark, sample_store)

    inputs = list(input_ids_by_stage.values())
    assert (
        list(input_ids_by_stage)
        == ["toxicity", "exact_dedup", "near_dedup", "mixing", "packing"]
        and len(inputs[0]) == 1000
    )
    for upstream_ids, downstream_ids in zip(inputs, inputs[1:]):
        assert (
            set(downstream_ids) < set(upstream_ids)
            and len(downstream_ids) > len(upstream_ids) / 2
        )
    assert sorted(
        row.doc_id for row in pieces_df.filter("start = 0").collect()
    ) == sorted(set(inputs[-1]))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_store, name):
    long_text = random_text(Random(19), 40_000, "qz")
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, long_text, "en", "a", 0),
        (None, "qq", "en", "b", 2),
    ]
    docs = documents(
        spark,
        [*rows, (4, "zz", "de", "a", 2), (4, "zz", "de", "a", 2)],
        EXTRA_COLUMNS_DDL,
    )

    result_df = STAGES[name](spark, docs, sample_store)

    ids = [
        row.doc_id
        for row in (
            result_df.filter("start = 0") if name == "packing" else result_df
        ).collect()
    ]
    expected = {"exact_dedup": [1, 3, 4, None], "near_dedup": [1, 2, 3, 4, None]}.get(
        name, [1, 2, 3, 4, 4, None]
    )
    if name == "mixing":
        assert set(ids) <= set(expected) and ids.count(4) in (0, 2)
    else:
        assert sorted(ids, key=str) == expected
    assert name == "packing" or result_df.dtypes == docs.dtypes
    assert (
        STAGES[name](
            spark, documents(spark, [], EXTRA_COLUMNS_DDL), sample_store
        ).collect()
        == []
    )
