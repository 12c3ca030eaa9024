"""Dashboard KPIs computed solely from the persisted marts, joined on their keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from railtally.functions.expressions import is_one_of, literal, only_if
from railtally.functions.keys import binary_key
from railtally.functions.measures import paired_sums
from railtally.operators.relational import aggregate, with_columns, explode_rows, melt
from railtally.plans.causes import with_cause_shares
from railtally.plans.marts import AVERAGES
from railtally.plans.metrics import SEVERITY_RATES
from railtally.runtime import prepare_lookup
from railtally.schemas import CAUSE_KEYS, ROUTE_COLUMNS

Marts = Mapping[str, DataFrame]

DASHBOARD_GROUP = ("route_pair", "year", "is_disrupted")
# Numerator and denominator of each KPI, as aggregate expressions over the punctuality fact table.
KPI_SUMS = {
    "punctuality_rate": (
        "sum(trains_ran) - sum(trains_late_arrival)",
        "sum(trains_ran)",
    ),
    **{
        name: paired_sums(*ratio) for name, ratio in (AVERAGES | SEVERITY_RATES).items()
    },
}


def build_mart_panel(fact_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Join the released fact table to its routes. Route keys are unique in a release, so the join cannot fan out."""
    return fact_df.join(
        routes_df.select("route_key", *ROUTE_COLUMNS, "route_pair"), "route_key"
    )


def compute_cause_mix_from_facts(
    panel_df: DataFrame,
    cause_fact_df: DataFrame,
    causes_df: DataFrame,
    group_by: Sequence[str],
) -> DataFrame:
    """Like ``cause_mix``, but join cause fact rows to their month and route on ``punctuality_key``.

    Standard causes are pivoted to one row per key before the join's shuffle. Other causes stay in long format.
    """
    group_keys = ["service", *group_by]
    join_key = "punctuality_key"
    group_lookup_df = with_columns(
        panel_df.select(join_key, *group_keys), punctuality_key=binary_key(join_key)
    )
    non_null_df = with_columns(
        cause_fact_df.filter("est_late_trains IS NOT NULL"),
        punctuality_key=binary_key(join_key),
    )
    is_standard = is_one_of("cause_key", CAUSE_KEYS)

    sum_exprs = {
        cause: f"sum({only_if(f'cause_key = {literal(cause)}', 'est_late_trains')})"
        for cause in CAUSE_KEYS
    }
    standard_df = aggregate(
        non_null_df.filter(is_standard), [join_key], **sum_exprs
    ).join(group_lookup_df, join_key)
    standard_df = aggregate(
        standard_df, group_keys, **{cause: f"sum({cause})" for cause in CAUSE_KEYS}
    )
    standard_df = melt(
        standard_df, group_keys, CAUSE_KEYS, "cause_key", "est_late_trains"
    ).filter("est_late_trains IS NOT NULL")

    non_standard_df = non_null_df.filter(
        f"cause_key IS NULL OR NOT {is_standard}"
    ).join(group_lookup_df, join_key)
    estimates_df = standard_df.unionByName(
        aggregate(
            non_standard_df,
            [*group_keys, "cause_key"],
            est_late_trains="sum(est_late_trains)",
        )
    )
    return with_cause_shares(estimates_df, group_keys).join(
        prepare_lookup(causes_df), "cause_key", "left"
    )


def compute_dashboard_kpis(
    marts: Marts, group_by: Sequence[str] = DASHBOARD_GROUP
) -> DataFrame:
    """Return one row per service, group and KPI, with its ``numerator``, ``denominator`` and ``value``.

    Numerators and denominators are additive across groups; values are not. Each fact table is aggregated separately
    so that cause rows cannot fan out the train counts.
    """
    group_keys = ["service", *group_by]
    panel_df = build_mart_panel(marts["fact_punctuality"], marts["dim_route"]).join(
        prepare_lookup(marts["dim_date"]), "month_start"
    )
    ratio_parts = ("numerator", "denominator")
    sum_exprs = {
        f"{kpi}_{part}": f"double({expr})"
        for kpi, exprs in KPI_SUMS.items()
        for part, expr in zip(ratio_parts, exprs)
    }
    row_exprs = (
        {"kpi": literal(kpi), **{part: f"{kpi}_{part}" for part in ratio_parts}}
        for kpi in KPI_SUMS
    )
    train_kpis_df = explode_rows(
        aggregate(panel_df, group_keys, **sum_exprs), group_keys, row_exprs
    )
    cause_kpis_df = compute_cause_mix_from_facts(
        panel_df, marts["fact_delay_cause"], marts["dim_delay_cause"], group_by
    ).selectExpr(
        *group_keys,
        "'est_cause_share' AS kpi",
        "cause_key",
        "cause_label_fr",
        "est_late_trains AS numerator",
        "est_total AS denominator",
    )
    return with_columns(
        cause_kpis_df.unionByName(train_kpis_df, allowMissingColumns=True),
        value="try_divide(numerator, denominator)",
    )
