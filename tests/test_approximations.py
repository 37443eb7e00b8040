"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest

from panelcast.plans import audits, dashboard, evaluation
from panelcast.schema import MEASURES
from tests import brute_force as slow
from tests import made_up


def _assert_quantiles(
    rows: list, groups: dict, quantiles: tuple, rank_error: float, slack: float = 0
) -> None:
    assert sorted(tuple(row[:-4]) for row in rows) == sorted(groups)
    for *key, count, low, middle, high in rows:
        values = sorted(groups[tuple(key)])
        assert count == len(values) and low <= middle <= high
        for quantile, estimate in zip(quantiles, (low, middle, high)):
            ranks = range(
                bisect_left(values, estimate - slack) + 1,
                bisect_right(values, estimate + slack) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks)
                <= rank_error * count + 1
            )


def test_measure_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in slow.run_equivalent_sql(data_dir, "panel"):
        for name in MEASURES:
            if row[name] is not None:
                groups[row["obs_date"].year, name].append(row[name])
    _assert_quantiles(
        dashboard.approx_measure_quantiles(spark, data_dir).collect(),
        groups,
        (0.05, 0.5, 0.95),
        0.01,
    )


def test_error_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for history, _, _, weights in slow.ridge_fits(data_dir).values():
        for sequence, error in zip(history.test, history.errors(weights, history.test)):
            groups[(sequence.day.year,)].append(abs(error))
    rows = evaluation.approx_error_quantiles(spark, data_dir).collect()
    _assert_quantiles(rows, groups, (0.5, 0.9, 0.99), 0.002, slack=1e-9)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write readings with high enough series cardinality that the sketches no longer count exactly."""
    readings = [
        made_up.make_reading(f"{name} {i}", None, received_at=datetime(2020, month, 1))
        for month, name in enumerate(("Town", "TOWN", "town"), 1)
        for i in range(10_000 * month, 10_000 * month + 25_000)
    ]
    return made_up.append_input_files(
        tmp_path_factory.mktemp("crowded"), readings=readings
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "crowded_dir"])
def test_reporting_series_distinct_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys_by_month = defaultdict(list)
    for row in slow.table(data_dir, "readings"):
        if row["country"]:
            month_offset = (
                (row["received_at"].year - 2000) * 12 + row["received_at"].month - 1
            )
            keys_by_month[made_up.month_end(month_offset)].append(
                row["country"].lower().replace(" ", "_")
            )
    rows = sorted(audits.approx_reporting_series(spark, data_dir).collect())
    seen_keys = set()
    assert [row.month_end for row in rows] == sorted(keys_by_month)
    for row in rows:
        keys = keys_by_month[row.month_end]
        seen_keys.update(keys)
        assert row.n_rows == len(keys)
        assert (row.n_series, row.n_series_so_far) == pytest.approx(
            (len(set(keys)), len(seen_keys)), rel=0.05, abs=2
        )
