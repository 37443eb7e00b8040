"""Tests for incremental loads and GDP restatements. All malformed lines and responses are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructType

from panelcast.plans import forecasting
from panelcast.plans.inputs import read_panel
from panelcast.plans.upkeep import (
    IncrementalPipeline,
    apply_successive_deliveries,
    restate_stored_gdp,
)
from panelcast.schema import TABLES
from panelcast.sources.standing_panel import IncrementalPanel
from panelcast.sources.tables import empty_table
from tests import made_up
from tests.compare import assert_same_rows, to_tuples
from tests.probes import count_scanned_rows, stopped_before_writing

PLACES = [
    made_up.place("land", indicator_code="A"),
    made_up.place("city", indicator_code="A", gdp_factor=1.5, held_out=True),
    made_up.place("abroad", indicator_code="B"),
    made_up.place("bare", indicator_code="A"),
]
FEED_READINGS = [
    row
    for name in ("Land", "City", "Abroad", "Unlisted")
    for row in made_up.make_series(name, 30)
]


def deliver(folder, readings=(), files=(), places=PLACES, **other_tables) -> str:
    return made_up.append_input_files(
        folder,
        readings=list(readings),
        panel_files=list(files),
        places=list(places),
        **other_tables,
    )


def make_series_file(name: str, n_months: int, extra_text: str = "") -> dict:
    return made_up.panel_file(
        name.lower(),
        made_up.csv_text(made_up.make_series(name, n_months, start=3)) + extra_text,
    )


def make_indicator_response(code: str, day_offset: int, *yearly_values) -> dict:
    body = made_up.make_response_body(*enumerate(yearly_values, 2000)).replace(
        "Infinity", "1e999"
    )
    return made_up.make_response(
        code, body, fetched_at=made_up.BASE_TIMESTAMP + timedelta(days=day_offset)
    )


def test_interrupted_batch_completes_before_next_and_changes_apply_exactly_once(
    spark, tmp_path
):
    day = made_up.month_end(0)
    out_dir = f"{tmp_path}/out"
    responses = [make_indicator_response("A", n, 10 * n) for n in (1, 2, 3)]
    readings = [made_up.make_reading("City", day)]
    batch_dirs = [
        deliver(tmp_path / str(n), readings, indicator_responses=[responses[n]])
        for n in range(3)
    ]
    restate_stored_gdp(spark, batch_dirs[0], out_dir)
    for table, expected_gdp in {
        "gdp_changes": 15,
        "enriched_panel": 15,
        "gdp_links": 30,
    }.items():
        with stopped_before_writing(table):
            restate_stored_gdp(spark, batch_dirs[1], out_dir)
        assert [
            row.gdp_per_capita for row in read_panel(spark, "unused", out_dir).collect()
        ] == [expected_gdp]
    restate_stored_gdp(spark, batch_dirs[2], out_dir)
    new_factor_dir = made_up.append_input_files(
        tmp_path / "moved",
        indicator_responses=[],
        places=[PLACES[1] | {"gdp_factor": 2.0}],
    )
    changes = [
        (2, responses[1], 15.0, 30.0),
        (3, responses[2], 30.0, 45.0),
        (4, responses[2], 45.0, 60.0),
    ]
    expected = [
        (batch_no, "city", day, "A", response["response_id"], old, new)
        for batch_no, response, old, new in changes
    ]
    assert_same_rows(restate_stored_gdp(spark, new_factor_dir, out_dir), expected)


def test_incremental_run_enriches_new_rows_and_retrains_places_with_restated_indicator(
    spark, tmp_path
):
    deliveries = [
        (
            FEED_READINGS[:-40],
            make_indicator_response("A", 0, 1, 2, 4),
            make_indicator_response("B", 0, 3, 1, 2),
        ),
        (FEED_READINGS[-40:], make_indicator_response("A", 1, 5, 2, 1)),
    ]
    for delivery_no, (readings, *responses) in enumerate(deliveries):
        full_data_dir = deliver(
            tmp_path / "whole",
            readings,
            places=PLACES[: 3 * delivery_no],
            indicator_responses=responses,
        )
        data_dir = deliver(
            tmp_path / str(delivery_no),
            readings,
            places=PLACES[:3],
            indicator_responses=responses,
        )
        result_df = apply_successive_deliveries(
            spark, data_dir, f"{tmp_path}/out", enriched=True
        )
    full_refresh_df = forecasting.ridge_next_month_forecast(
        spark, full_data_dir, panel="enriched"
    ).drop("last_co2")
    assert_same_rows(
        result_df.filter("changed_in = 2").select(full_refresh_df.columns),
        full_refresh_df,
    )


def test_single_reading_or_response_scans_and_rewrites_small_subset_of_panel(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    column_exprs = (
        "id AS report_id",
        "concat('p', id % 2000) AS country",
        "DATE'2000-01-01' + int(id DIV 2000) AS obs_date",
    )
    feed_df = (
        spark.range(200_000)
        .selectExpr(*column_exprs)
        .to(StructType.fromDDL(TABLES["readings"]))
    )
    places = made_up.make_dataframe(
        spark,
        "places",
        [made_up.place(f"p{n}", indicator_code=f"C{n // 2}") for n in range(2000)],
    )
    pipeline = IncrementalPipeline(spark, str(tmp_path))
    empty_files_df = empty_table(spark, "panel_files")
    pipeline.apply(feed_df, empty_files_df, places)

    panel = IncrementalPanel(spark, str(tmp_path))
    reading_df = made_up.make_dataframe(
        spark, "readings", [made_up.make_reading("p7", date(2000, 1, 5))]
    )
    response_df = made_up.make_dataframe(
        spark, "indicator_responses", [make_indicator_response("C9", 0, 5)]
    )
    steps = {
        100: lambda: pipeline.apply(reading_df, empty_files_df, places),
        200: lambda: panel.restate(response_df, places),
    }
    for n_written, step in steps.items():
        assert 0 < count_scanned_rows(spark, panel.rows.table.path, step) < 12_000
        assert spark.read.parquet(panel.rows.table.folders()[-1]).count() == n_written
    assert panel.rows.read().count() == 200_000


def test_newly_listed_places_without_yearly_gdp_are_scanned_only_if_held_out(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    panel = IncrementalPanel(spark, str(tmp_path))
    panel.load(made_up.make_dataframe(spark, "readings", FEED_READINGS))

    def link_places(*places: dict) -> None:
        panel.restate(
            empty_table(spark, "indicator_responses"),
            made_up.make_dataframe(spark, "places", list(places)),
        )

    assert (
        count_scanned_rows(
            spark, panel.rows.table.path, lambda: link_places(PLACES[0], PLACES[2])
        )
        == 0
    )
    assert panel.links.read().count() == 2
    for held_out in (True, False):
        link_places(PLACES[1] | {"held_out": held_out})
        assert (
            to_tuples(panel.rows.read().filter("NOT in_combined").select("series_key"))
            == [("city",)] * 30 * held_out
        )
