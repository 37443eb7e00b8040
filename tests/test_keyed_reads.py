"""Test that multi-key lookups on a clustered table cost no more than a full scan."""

import re
from datetime import date

import pytest

from panelcast.functions.cleaning import series_bucket
from panelcast.plans.inputs import read_saved_pairs
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.panel_table import PanelTable
from panelcast.sources.store import StoredTable
from panelcast.streaming.readings import NextMonthForecasts
from tests import made_up


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_range_predicates(df) -> int:
    return df._jdf.queryExecution().analyzed().toString().count(" >= ")


@pytest.mark.parametrize(
    ("wanted", "n_ranges"),
    [
        ("bucket % 3 = 0", 1),
        ("bucket % 1000 < 50", 16),
        ("bucket % 100 = 0", 100),
        ("bucket < 0", 0),
    ],
)
def test_lookup_uses_multiple_range_predicates_only_when_selective(
    spark, tmp_path, wanted, n_ranges
):
    table = StoredTable(spark, str(tmp_path), "bucket int", cluster_by="bucket")
    df = spark.range(10_000).selectExpr("int(id) AS bucket")
    table.overwrite(df)
    result_df = table.read_around(df.filter(wanted))
    assert count_range_predicates(result_df) == n_ranges
    assert set(result_df.collect()) >= set(df.filter(wanted).collect())


def test_fetch_uses_broadcast_join_without_shuffle(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(spark, str(tmp_path), "series_key string, id bigint")
    df = spark.range(3000).selectExpr("string(id % 1000) AS series_key", "id")
    table.replace(df)
    result_df = table.fetch(df.filter("id % 4 = 0"))
    assert "BroadcastHashJoin" in get_executed_plan(
        result_df
    ) and "hashpartitioning" not in get_executed_plan(result_df)
    assert sorted(row.id for row in result_df.collect()) == list(range(0, 3000, 4))


def test_reading_all_series_uses_single_range_predicate(spark, tmp_path):
    panel = PanelTable(spark, str(tmp_path))
    panel.merge(
        made_up.make_dataframe(
            spark,
            "readings",
            [made_up.make_reading(f"p{n}", date(2000, 1, 31)) for n in range(500)],
        ),
        1,
    )
    result_df = panel.read_series(panel.read().select("series_key", series_bucket()))
    assert count_range_predicates(result_df) == 1 and result_df.count() == 500


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the last DataFrame written to each StoredTable, keyed by table name."""
    original_write = StoredTable._write
    dfs_by_table = {}

    def spy_write(table, df, *versions):
        dfs_by_table[table.path.rpartition("/")[2]] = df
        original_write(table, df, *versions)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    return dfs_by_table


def test_merge_deduplicates_and_clusters_with_single_sort(spark, tmp_path, written):
    panel = PanelTable(spark, f"{tmp_path}/panel")
    readings = made_up.make_series("A", 3) + made_up.make_series("a", 3)
    panel.merge(made_up.make_dataframe(spark, "readings", readings), 1)
    assert sorted(row.report_id for row in panel.read().collect()) == [
        row["report_id"] for row in readings[3:]
    ]
    after_shuffle, before_shuffle = get_executed_plan(
        written["panel"].sortWithinPartitions("bucket")
    ).split("Exchange ")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert after_shuffle.count("Sort ") == 1


def test_forecast_stream_selects_updated_series_without_sort_merge_join(
    spark, tmp_path, settings, written
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    model_tables = {
        "saved_models": [made_up.network("new_a")],
        "saved_scalers": [made_up.scaler("new_a")],
    }
    job = NextMonthForecasts(
        spark,
        str(tmp_path),
        read_saved_pairs(
            spark, made_up.append_input_files(tmp_path / "in", **model_tables)
        ),
    )
    readings = (
        made_up.make_series("New A", 12)
        + made_up.make_series("NEW_A", 12, start=12)
        + [made_up.make_reading("B", None)]
    )
    job.update(made_up.make_dataframe(spark, "readings", readings), 1)
    assert [(row.series_key, row.forecast_date) for row in job.read().collect()] == [
        ("new_a", made_up.month_end(24))
    ]
    assert not re.search(
        "SortMergeJoin .* LeftSemi", get_executed_plan(written["forecasts"])
    )
