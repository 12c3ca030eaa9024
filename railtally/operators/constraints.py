"""Declarative data quality constraints on named models, and a report of their results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from railtally.functions.expressions import any_of, is_one_of, literal, total
from railtally.functions.keys import binary_key
from railtally.operators.audits import (
    find_duplicate_keys,
    outside_tolerance,
    find_orphan_keys,
    find_invalid_share_totals,
    find_violations,
)
from railtally.operators.relational import (
    aggregate,
    with_columns,
    explode_rows,
    create_local_df,
    union_all,
)
from railtally.operators.repeats import find_candidate_rows

Models = Mapping[str, DataFrame]

WHOLE_ROW = "*"


@dataclass(frozen=True)
class FailureCounter:
    """An aggregate expression that counts failures per ``key`` in the rows matching ``where``.

    If ``parent`` is set, only keys missing from that model count. Counters on the same model and key share a shuffle.
    String keys are binary-encoded for the shuffle, so the aggregate may count the key but must not use its value.

    ``of_repeats`` means a failure is still detected when several keys' rows are merged, which allows prefiltering by
    key hash. ``few_keys`` marks a single aggregate call on a low-cardinality key, so row-level rules can be counted
    in the same groups.
    """

    key: tuple[str, ...]
    failures: str
    where: str = "true"
    parent: str | None = None
    of_repeats: bool = False
    few_keys: bool = False


# Named failure counters, grouped by model, key and ``where`` filter.
CounterGroups = dict[tuple[str, tuple[str, ...], str], dict[str, FailureCounter]]


@dataclass(frozen=True)
class Constraint:
    """A check on a model, defined by either a predicate for failing rows or a function that returns the failures.

    ``tallies`` count failures without retrieving the rows. Up to ``warn_up_to`` failures produce only a warning.
    """

    model: str
    test: str
    subject: str
    fails_where: str | None = None
    find: Callable[[Models], DataFrame] | None = None
    tallies: tuple[FailureCounter, ...] = ()
    warn_up_to: int = 0

    @property
    def name(self) -> str:
        return f"{self.model}.{self.test}.{self.subject}"

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the rows or keys that violate this constraint."""
        return (
            self.find(models)
            if self.find
            else models[self.model].filter(self.fails_where)
        )


def expect_not_null(model: str, column: str) -> Constraint:
    return Constraint(model, "not_null", column, fails_where=f"{column} IS NULL")


def expect_range(
    model: str, column: str, low: float | None = None, high: float | None = None
) -> Constraint:
    """Expect values within inclusive bounds. Nulls pass, and NaN compares greater than any bound."""
    bound_violations = [
        f"{column} {op} {bound}"
        for op, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return Constraint(
        model, "accepted_range", column, fails_where=any_of(bound_violations)
    )


def expect_unique(model: str, column: str) -> Constraint:
    """Expect unique values. Each duplicated non-null value counts as one failure."""

    def find(models: Models) -> DataFrame:
        return find_duplicate_keys(
            models[model].filter(f"{column} IS NOT NULL"), [column]
        )

    return Constraint(
        model,
        "unique",
        column,
        find=find,
        tallies=(FailureCounter((column,), f"int(count({column}) > 1)"),),
    )


def expect_primary_key(model: str, column: str) -> tuple[Constraint, Constraint]:
    null_counter = FailureCounter((column,), f"count(*) - count({column})")
    return expect_unique(model, column), replace(
        expect_not_null(model, column), tallies=(null_counter,)
    )


def expect_unique_combination(
    model: str, columns: Sequence[str], last_is_usually: Sequence[str] = ()
) -> Constraint:
    """Expect a unique composite key. Each duplicated combination counts as one failure, and nulls compare equal.

    ``last_is_usually`` is only a performance hint: it lists the last column's expected values, which are counted
    with conditional aggregates grouped by the other columns.
    """

    def find(models: Models) -> DataFrame:
        return find_duplicate_keys(models[model], columns)

    *leading, last = columns
    counters = (FailureCounter(tuple(columns), "int(count(*) > 1)", of_repeats=True),)
    if last_is_usually:
        duplicate_count = total(
            f"int(count_if({last} = {literal(value)}) > 1)" for value in last_is_usually
        )
        is_unlisted = f"{last} IS NULL OR NOT {is_one_of(last, last_is_usually)}"
        counters = FailureCounter(
            tuple(leading), duplicate_count, of_repeats=True
        ), replace(counters[0], where=is_unlisted)
    return Constraint(
        model, "unique_combination", WHOLE_ROW, find=find, tallies=counters
    )


def expect_values(model: str, column: str, allowed: Sequence[str]) -> Constraint:
    """Expect values from ``allowed``. Each distinct invalid value counts as one failure. Nulls pass."""

    def find(models: Models) -> DataFrame:
        return aggregate(
            models[model].filter(f"NOT {is_one_of(column, allowed)}"),
            [column],
            row_count="count(*)",
        )

    invalid_counter = FailureCounter(
        (column,), "max(1)", where=f"NOT {is_one_of(column, allowed)}", few_keys=True
    )
    return Constraint(
        model, "accepted_values", column, find=find, tallies=(invalid_counter,)
    )


def expect_parent(
    model: str, column: str, parent: str, few_values: bool = False
) -> Constraint:
    """Expect non-null foreign keys to exist in the parent's column of the same name. Each orphan row is one failure.

    ``few_values`` is only a performance hint for low-cardinality columns: row-level rules then share this test's scan.
    """

    def find(models: Models) -> DataFrame:
        return find_orphan_keys(models[model], models[parent], column)

    orphan_counter = FailureCounter(
        (column,), f"count({column})", parent=parent, few_keys=few_values
    )
    return Constraint(
        model, "relationships", column, find=find, tallies=(orphan_counter,)
    )


def expect_shares_total(
    model: str, key: str, share_column: str, tolerance: float, warn_up_to: int = 0
) -> Constraint:
    """Expect percentages to sum to 100 per key. Each key outside ``tolerance`` counts as one failure."""

    def find(models: Models) -> DataFrame:
        return find_invalid_share_totals(
            models[model], key, share_column, 100, tolerance
        )

    counter = FailureCounter(
        (key,), f"int({outside_tolerance(f'sum({share_column})', 100, tolerance)})"
    )
    return Constraint(
        model,
        "shares_total",
        WHOLE_ROW,
        find=find,
        tallies=(counter,),
        warn_up_to=warn_up_to,
    )


def evaluate_constraints(
    models: Models, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return one row per constraint with its failure count and a status of 'pass', 'warn' or 'error'.

    A model's row-level rules share one scan, its counters on the same key share one aggregation, and all checks share
    the final shuffle. A low-cardinality counter is merged into the row-level scan, which runs eagerly if its result
    could make another scan unnecessary.
    """
    row_rules: dict[str, dict[str, str]] = {}
    counter_groups: CounterGroups = {}
    for index, constraint in enumerate(constraints):
        for counter in constraint.tallies:
            counter_groups.setdefault(
                (constraint.model, counter.key, counter.where), {}
            )[str(index)] = counter
        if not constraint.tallies:
            row_rules.setdefault(constraint.model, {})[
                str(index)
            ] = constraint.fails_where
    failure_dfs = []
    for (model, key, where), counters in list(counter_groups.items()):
        if (
            model in row_rules
            and (model, key, where) in counter_groups
            and all(c.few_keys for c in counters.values())
        ):
            failure_dfs.append(
                _pop_and_evaluate_with_row_rules(
                    models, counter_groups, model, key, where, row_rules.pop(model)
                )
            )
    for group_id in sorted(
        counter_groups, key=lambda group: not _get_parent_models(counter_groups[group])
    ):
        if group_id in counter_groups:
            failure_dfs.append(
                _pop_and_evaluate_group(models, counter_groups, *group_id)
            )
    failure_dfs += [
        find_violations(models[model], rules, ["1L AS failures"])
        for model, rules in row_rules.items()
    ]
    counts_df = aggregate(union_all(failure_dfs), ["check_name"], found="sum(failures)")

    constraints_df = create_local_df(
        counts_df.sparkSession,
        [
            (str(index), c.model, c.test, c.subject, c.warn_up_to)
            for index, c in enumerate(constraints)
        ],
        "check_name string, model string, test string, subject string, warn_up_to bigint",
    )
    return constraints_df.join(counts_df, "check_name", "left").selectExpr(
        "model",
        "test",
        "subject",
        "coalesce(found, 0) AS failures",
        "CASE WHEN found IS NULL THEN 'pass' WHEN found <= warn_up_to THEN 'warn' ELSE 'error' END AS status",
    )


def _get_parent_models(counters: Mapping[str, FailureCounter]) -> list[str]:
    return sorted({counter.parent for counter in counters.values() if counter.parent})


def _is_single_string_key(df: DataFrame, key: Sequence[str]) -> bool:
    return len(key) == 1 and (key[0], "string") in df.dtypes


def _pop_and_evaluate_with_row_rules(
    models: Models,
    counter_groups: CounterGroups,
    model: str,
    key: tuple[str, ...],
    where: str,
    rules: Mapping[str, str],
) -> DataFrame:
    """Pop a counter group and evaluate it in the same scan as the row-level ``rules``.

    The scan also tests the filters of the model's other counter groups and removes groups that match no rows.
    """
    filtered_groups = {
        f"rows_{index}": (name, other_key, condition)
        for index, (name, other_key, condition) in enumerate(counter_groups)
        if name == model and condition not in ("true", where)
    }
    group_filters = {
        name: condition for name, (_, _, condition) in filtered_groups.items()
    }
    failures_df = _pop_and_evaluate_group(
        models, counter_groups, model, key, where, {**rules, **group_filters}
    )
    if not group_filters:
        return failures_df
    totals = dict(
        aggregate(failures_df, ["check_name"], failures="sum(failures)").collect()
    )
    for name in group_filters.keys() - totals.keys():
        del counter_groups[filtered_groups[name]]
    return create_local_df(
        failures_df.sparkSession,
        list(totals.items()),
        "check_name string, failures bigint",
    )


def _pop_and_evaluate_group(
    models: Models,
    counter_groups: CounterGroups,
    model: str,
    key: tuple[str, ...],
    where: str,
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pop a counter group and return ``check_name`` and ``failures`` for each key and counter with failures.

    The join already shuffles a parent's keys, so the parent's counters on that key are popped and evaluated too.
    ``rules`` are row-level predicates counted in the same groups. They are only passed for low-cardinality keys,
    which are not worth binary-encoding.
    """
    rows, counters = models[model].filter(where), counter_groups.pop(
        (model, key, where)
    )
    if rules:
        rows = find_violations(models[model], {**rules, "tallied": where}, key)
        filter_clause = "FILTER (WHERE check_name = 'tallied')"
        counters = {
            name: replace(counter, failures=f"{counter.failures} {filter_clause}")
            for name, counter in counters.items()
        }
        counters |= {
            name: FailureCounter(key, f"count_if(check_name = {literal(name)})")
            for name in rules
        }
    is_string_key = all(
        _is_single_string_key(models[name], key)
        for name in (model, *_get_parent_models(counters))
    )
    encoded_keys = {
        column: binary_key(column) for column in key if is_string_key and not rules
    }
    counts_df = _count_failures_by_key(
        with_columns(rows, **encoded_keys), key, counters
    )
    failure_exprs = {name: f"count_{name}" for name in counters}
    for index, parent in enumerate(_get_parent_models(counters)):
        parent_group_id, zero_if_matched = (parent, key, "true"), f"excused_{index}"
        parent_counters = (
            {}
            if _get_parent_models(counter_groups.get(parent_group_id, {}))
            else counter_groups.pop(parent_group_id, {})
        )
        parent_df = _count_failures_by_key(
            with_columns(models[parent], **encoded_keys),
            key,
            parent_counters,
            every_key=True,
        )
        counts_df = counts_df.join(
            parent_df.selectExpr("*", f"0L AS {zero_if_matched}"),
            list(key),
            "full" if parent_counters else "left",
        )
        failure_exprs |= {name: f"count_{name}" for name in parent_counters}
        failure_exprs |= {
            name: f"coalesce({zero_if_matched}, count_{name})"
            for name in counters
            if counters[name].parent == parent
        }
    rows = (
        {"check_name": literal(name), "failures": count}
        for name, count in failure_exprs.items()
    )
    return explode_rows(counts_df, [], rows).filter("failures > 0")


def _count_failures_by_key(
    df: DataFrame,
    key: Sequence[str],
    counters: Mapping[str, FailureCounter],
    every_key: bool = False,
) -> DataFrame:
    """Aggregate each counter by key. Keys without failures may be omitted unless ``every_key`` is set."""
    count_exprs = {
        f"count_{name}": f"bigint({counter.failures})"
        for name, counter in counters.items()
    }
    if not every_key and all(counter.of_repeats for counter in counters.values()):
        df = find_candidate_rows(
            df, key, any_of(f"{count} > 0" for count in count_exprs.values())
        )
    return (
        aggregate(df, key, **count_exprs) if count_exprs else df.select(*key).distinct()
    )
