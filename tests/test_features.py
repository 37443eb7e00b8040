"""Example-based tests for data cleaning, lag features, train/test splits and error metrics."""

from pyspark.sql.functions import col

from panelcast.functions.cleaning import clip, series_key
from panelcast.functions.metrics import error_metrics
from panelcast.operators import features
from panelcast.operators.panel import to_panel
from panelcast.sources.files import write_files
from tests import made_up
from tests.compare import assert_same_rows, to_tuples


def _build_lagged_panel(spark, readings: list[dict]):
    return features.add_lags(
        to_panel(made_up.make_dataframe(spark, "readings", readings))
    )


def test_series_key_normalizes_only_case_and_spaces(spark):
    expected_keys = {"Île  ŽA ": "île__ža_", "A_b": "a_b", "A\tB C": "a\tb c"}
    df = spark.createDataFrame([(name,) for name in expected_keys], "name string")
    assert dict(to_tuples(df.select("name", series_key("name")))) == expected_keys


def test_file_names_are_safe_and_distinct(spark, tmp_path):
    keys = [
        "plain_key",
        "a/b",
        "a-b",
        "a,b",
        "../up",
        "_hidden",
        ".hidden",
        "é" * 300,
        "x" * 300,
        "",
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    index_df = write_files(
        df.selectExpr("key", "key || '.csv' AS file_name", "key AS content"),
        str(tmp_path),
    )
    output_prefix = f"file:{next(tmp_path.glob('files-*'))}/"
    file_names = {
        key: path.removeprefix(output_prefix) for key, path in index_df.collect()
    }
    assert file_names["plain_key"] == "plain_key.csv" and len(
        set(file_names.values())
    ) == len(keys)
    for name in file_names.values():
        assert "/" not in name and name[0] not in "._" and len(name.encode()) < 255


def test_clip_preserves_nulls_and_treats_null_bound_as_unbounded(spark):
    df = spark.sql(
        "VALUES (-1D, 0D), (-1D, NULL), (NULL, 0D), (7D, 0D) AS t(value, low)"
    )
    assert to_tuples(df.select(clip(col("value"), col("low"), 5.0))) == [
        (0.0,),
        (-1.0,),
        (None,),
        (5.0,),
    ]


def test_mape_is_large_but_finite_for_zero_actual(spark):
    metrics_df = spark.sql("VALUES (0D, 3D), (4D, 8D) AS t(y, yhat)").agg(
        *error_metrics()
    )
    assert_same_rows(metrics_df, [(2, 3.5, 12.5**0.5, 100 * (3e9 + 1) / 2)])


def test_missing_co2_invalidates_its_row_and_lags_1_3_6_and_12(spark):
    readings = made_up.make_series("A", 40)
    readings[20]["co2_per_capita"] = made_up.NAN
    incomplete_df = features.number_complete_rows(
        _build_lagged_panel(spark, readings)
    ).filter("complete_no IS NULL")
    assert_same_rows(
        incomplete_df.select("obs_date"),
        [(made_up.month_end(i),) for i in (*range(12), 20, 21, 23, 26, 32)],
    )


def test_lags_ignore_calendar_gaps(spark):
    readings = [
        made_up.make_reading("A", made_up.month_end(offset), co2=float(offset))
        for offset in (0, 1, 50)
    ]
    lagged_df = _build_lagged_panel(spark, readings)
    assert_same_rows(
        lagged_df.select("co2_per_capita", "co2_lag_1"),
        [(0.0, None), (1.0, 0.0), (50.0, 1.0)],
    )


def test_row_counts_per_stage_and_training_status(spark):
    expected = [
        (21, 9, 0, 0, 0, 0, "too_short"),
        (22, 10, 0, 0, 0, 0, "no_sequences"),
        (25, 13, 1, 0, 0, 1, "no_sequences"),
        (26, 14, 2, 1, 0, 1, "no_sequences"),
        (27, 15, 3, 2, 1, 1, "ok"),
        (287, 275, 263, 210, 178, 53, "ok"),
    ]
    lagged_df = _build_lagged_panel(
        spark,
        [
            row
            for n_rows, *_ in expected
            for row in made_up.make_series(f"P{n_rows}", n_rows)
        ],
    )
    counts_df = lagged_df.groupBy("series_key").agg(*features.row_count_aggregates())
    assert_same_rows(
        features.with_training_status(counts_df).drop("series_key"), expected
    )
