"""Test running sums, lags and nearest non-null values across chunks against a pure-Python reference."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from panelcast.operators.numbering import add_global_row_number
from panelcast.operators.ordered import OrderedGroups
from tests.compare import assert_same_rows

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "cold", None]),
        st.integers(-3, 3),
        st.none() | st.integers(-9, 9),
    ),
    min_size=25,
    max_size=80,
)


def _compute_expected_rows(rows: list[tuple]) -> list[tuple]:
    groups, expected = defaultdict(list), []
    for row_id, key, _, value in sorted(rows, key=lambda row: (-row[2], row[0])):
        groups[key].append((row_id, value))
    for group in groups.values():
        values = [value for _, value in group]
        for i, (row_id, current) in enumerate(group):
            preceding, following = (
                [value for value in frame if value is not None]
                for frame in (values[:i], values[i + 1 :])
            )
            sums = sum(preceding), sum(preceding) + (current or 0) + sum(following)
            lags = [values[i - lag] if i >= lag else None for lag in (1, 7)]
            expected.append(
                (
                    row_id,
                    *sums,
                    i + 1,
                    len(group),
                    *lags,
                    [None, *preceding][-1],
                    [*following, None][0],
                )
            )
    return expected


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(ROWS_STRATEGY)
@example([(None, 0, 5)] + [(None, 0, None)] * 40 + [(None, 0, 6), ("alone", 0, 1)])
def test_handles_chunks_shorter_than_lag_and_all_null_chunks(
    spark, tiny_chunks, generated_rows
):
    rows = [(row_id, *row) for row_id, row in enumerate(generated_rows)]
    df = spark.createDataFrame(
        rows, "id int, key string, weight int, value int"
    ).coalesce(2)
    groups = OrderedGroups(df, "key", ["-weight", "id"])
    assert groups.is_split
    result_df = groups.with_sums(
        groups.place(df), before={"before": "value"}, total={"total": "value"}
    )
    result_df = groups.with_lags(result_df, "value", {"lag_1": 1, "lag_7": 7})
    result_df = groups.with_neighbours(result_df, "value", "earlier", "later")
    assert_same_rows(
        groups.release(result_df).drop("key", "weight", "value"),
        _compute_expected_rows(rows),
    )


def test_global_row_number_balances_partitions_when_most_keys_tie(spark):
    rows = add_global_row_number(
        spark.range(4000).selectExpr("nullif(greatest(3999 - id, 3000), 3999) AS key"),
        ["key"],
    ).collect()
    assert sorted((row.number, row.key) for row in rows) == list(
        enumerate([None, *[3000] * 3000, *range(3000, 3999)])
    )
    assert max(Counter(row.part for row in rows).values()) < 1000
