"""Tests for the dashboard's delay cause metrics, computed from the two fact tables."""

from __future__ import annotations

from railtally.functions.expressions import string_array
from railtally.operators.relational import create_local_df
from railtally.plans.dashboard import compute_cause_mix_from_facts
from railtally.runtime import session_setting
from railtally.schemas import CAUSE_KEYS
from tests.builders import CAUSES, make_df
from tests.comparing import assert_same_rows, shuffle_row_counts


def test_cause_mix_shuffles_one_row_per_punctuality_key(spark):
    panel = spark.range(200).selectExpr(
        "md5(string(id)) AS punctuality_key", "'National' AS service"
    )
    cause_key_expr = f"explode({string_array(CAUSE_KEYS)}) AS cause_key"
    cause_fact = panel.selectExpr(
        "punctuality_key", cause_key_expr, "2D AS est_late_trains"
    )

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        cause_mix = compute_cause_mix_from_facts(
            panel, cause_fact, make_df(spark, "delay_causes", CAUSES), []
        )
        assert {
            row.cause_key: row.est_late_trains for row in cause_mix.collect()
        } == dict.fromkeys(CAUSE_KEYS, 400)

    assert max(shuffle_row_counts(cause_mix)) == 200


def test_cause_mix_includes_unknown_causes_and_omits_null_estimates(spark):
    panel = create_local_df(
        spark,
        [("a", "National"), ("b", "National")],
        "punctuality_key string, service string",
    )
    rows = [
        ("a", "external", 1.0),
        ("a", "external", 1.0),
        ("b", "external", 2.0),
        ("a", "infrastructure", None),
    ]
    rows += [
        ("a", "strike", 1.0),
        ("b", "strike", 2.0),
        ("b", None, 1.0),
        ("orphan", "external", 9.0),
    ]
    cause_fact = create_local_df(
        spark, rows, "punctuality_key string, cause_key string, est_late_trains double"
    )

    cause_mix = compute_cause_mix_from_facts(
        panel, cause_fact, make_df(spark, "delay_causes", CAUSES), []
    )

    assert_same_rows(
        cause_mix.select("cause_key", "est_late_trains", "est_total").collect(),
        [("external", 4.0, 8.0), ("strike", 3.0, 8.0), (None, 1.0, 8.0)],
    )
