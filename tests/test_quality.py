"""Tests for the quality report's finding counts and the accuracy of approximate aggregates."""

from __future__ import annotations
from datetime import date

import pytest
from railtally.queries.metrics import approx_delay_quantiles
from railtally.queries.quality import approx_raw_cardinalities, raw_quality_report
from tests.builders import write_store
from tests.comparing import connect


@pytest.fixture(params=["large", "messy"])
def store_dir(request, data_dir, messy_store) -> str:
    return str(data_dir / "sf0.1") if request.param == "large" else messy_store


def test_report_for_empty_store_has_one_row_per_check(spark, tmp_path):
    assert [
        row.affected
        for row in raw_quality_report(spark, write_store(tmp_path)).collect()
    ] == [0] * 29


def test_cardinalities_are_within_five_percent(spark, store_dir):
    estimates = approx_raw_cardinalities(spark, store_dir).collect()

    assert len(estimates) == 45
    with connect(store_dir) as connection:
        for table, column, non_null, estimate in estimates:
            count_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
            ((expected_non_null, exact),) = connection.execute(count_sql).fetchall()
            assert non_null == expected_non_null and abs(estimate - exact) <= max(
                2, 0.05 * exact
            )
