"""Test lineage tracking from results to their source models, rows and files."""

import math
import string
from pathlib import Path

import numpy as np
import pytest

from panelcast.kernels.raster import render_line_chart
from panelcast.plans import end_to_end
from panelcast.plans.results import TrackedResults, refresh_stale_results
from panelcast.sources.model_store import ModelStore
from panelcast.sources.provenance import Provenance
from panelcast.sources.store import StoredTable
from tests import brute_force as slow
from tests import made_up
from tests.compare import assert_same_rows, get_file_mtimes, to_tuples
from tests.probes import read_png, stopped_before_writing


def _read_file_bytes(path: str) -> bytes:
    return Path(path.removeprefix("file:")).read_bytes()


def test_refresh_atomically_recomputes_or_removes_only_stale_results(spark, tmp_path):
    keys = ["kept", "αθήνα", "remodelled", "rescaled", "restated", "damaged", "unsaved"]
    tables = {
        "readings": [row for key in keys for row in made_up.make_series(key, 40)]
        + made_up.make_series("emptied", 25),
        "saved_models": [made_up.network(key) for key in [*keys[:-1], "emptied"]],
        "saved_scalers": [made_up.scaler(key) for key in [*keys, "emptied"]],
    }
    initial_dir = made_up.append_input_files(tmp_path / "first", **tables)
    out_dir = tmp_path / "out"
    made_up.append_input_files(tmp_path / "second", **tables)
    updated_dir = made_up.append_input_files(
        tmp_path / "second",
        readings=[
            made_up.make_reading(key, made_up.month_end(0), None)
            for key in ("restated", "emptied")
        ],
        saved_models=[
            *map(made_up.network, ("remodelled", "unsaved")),
            made_up.network("damaged", out_b=math.nan),
        ],
        saved_scalers=[made_up.scaler("rescaled", scales=[3000.0] * 7)],
    )
    results = TrackedResults(spark, str(out_dir))
    initial_rows = refresh_stale_results(spark, initial_dir, str(out_dir)).collect()
    before = to_tuples(results.summary()), to_tuples(results.predictions())
    with stopped_before_writing("results"):
        refresh_stale_results(spark, updated_dir, str(out_dir))
    assert (to_tuples(results.summary()), to_tuples(results.predictions())) == before

    rows = refresh_stale_results(spark, updated_dir, str(out_dir)).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        slow.expected_refresh_results(initial_dir, updated_dir),
    )
    assert (
        sorted(row.state for row in rows)
        == ["kept"] * 2 + ["new"] + ["redone"] * 3 + ["withdrawn"] * 2
    )
    predictions_by_key = results.predictions().toPandas().groupby("series_key")
    for row in rows:
        assert (
            row.chart_path in {initial_row.chart_path for initial_row in initial_rows}
        ) == (row.state == "kept")
        assert (
            (row.chart_path is None)
            == (row.state == "withdrawn")
            == (row.series_key not in predictions_by_key.groups)
        )
        if row.chart_path:
            predictions = predictions_by_key.get_group(row.series_key)
            assert slow.summary(predictions.y, predictions.yhat) == pytest.approx(
                row[5:9]
            )
            assert row.series_key in read_png(_read_file_bytes(row.chart_path))[0]
    assert_same_rows(results.export.read(), results.summary())

    before = get_file_mtimes(out_dir)
    assert {
        row.state
        for row in refresh_stale_results(spark, updated_dir, str(out_dir)).collect()
    } == {"kept"}
    assert get_file_mtimes(out_dir) == before


def test_distinct_names_render_distinct_chart_titles():
    names = [
        "αθήνα",
        "софия",
        "x" * 99 + "a",
        "x" * 99 + "b",
        "x" * 9000,
        "x" * 9001,
        "α",
        "[3b1]",
        "",
        "  ",
    ]
    names += [
        *string.printable,
        *"èéêëẽěçåÅıſß",
        "\N{ANGSTROM SIGN}",
        "\N{KELVIN SIGN}",
        "e\u0301",
    ]
    images = [
        read_png(
            render_line_chart(
                f"{name}: title", np.arange(3), {"Actual": np.arange(3.0)}
            )
        )[1]
        for name in names
    ]
    assert len({image.tobytes() for image in images}) == len(names)
    assert len({image[-350:].tobytes() for image in images}) == 1


def test_provenance_detects_changed_files_settings_and_outputs(spark, tmp_path):
    def make_provenance(**settings) -> Provenance:
        return Provenance(
            spark,
            f"{tmp_path}/record",
            [f"{tmp_path}/in", f"{tmp_path}/absent"],
            [output],
            settings,
        )

    (tmp_path / "in/deep").mkdir(parents=True)
    for name in ("same", "deep/edited", "dropped"):
        (tmp_path / "in" / name).write_text("one")
    output = StoredTable(spark, f"{tmp_path}/output", None)
    output.overwrite(spark.range(1))
    assert not make_provenance(level=1).is_current()
    make_provenance(level=1).record()
    assert make_provenance(level=1).is_current()

    for name in ("in/deep/edited", "absent"):
        (tmp_path / name).write_text("two")
    (tmp_path / "in/dropped").unlink()
    changes = {
        (row.name.rpartition("/")[2], row.change)
        for row in make_provenance(level=2).changes().collect()
    }
    assert changes == {
        ("edited", "altered"),
        ("absent", "added"),
        ("dropped", "removed"),
        ("level", "altered"),
    }
    make_provenance().record()
    output.overwrite(spark.range(2))
    assert not make_provenance().is_current()


def test_end_to_end_detects_changed_input_and_reruns_on_request(
    spark, tmp_path, caplog
):
    def run_pipeline(**options) -> dict:
        return dict(
            to_tuples(
                end_to_end.run_end_to_end(spark, data_dir, str(out_dir), **options)[
                    "series_key", "n_rows"
                ]
            )
        )

    def get_model_ids() -> set:
        return set(
            to_tuples(
                ModelStore.in_folder(spark, str(out_dir)).models()[
                    "series_key", "model_id"
                ]
            )
        )

    places = [made_up.place(key, listed=True) for key in ("ash", "elm")]
    out_dir = tmp_path / "out"
    readings = made_up.make_series("Ash", 40) + made_up.make_series("Elm", 40)
    data_dir = made_up.append_input_files(
        tmp_path / "in", readings=readings, places=places, indicator_responses=[]
    )
    initial_counts = run_pipeline()
    initial_model_ids = get_model_ids()
    initial_mtimes = get_file_mtimes(out_dir)
    assert (
        run_pipeline(if_changed=True) == initial_counts and "since" not in caplog.text
    )
    made_up.append_input_files(
        tmp_path / "in", readings=made_up.make_series("Ash", 2, start=40)
    )
    assert (
        run_pipeline() == initial_counts
        and get_file_mtimes(out_dir) == initial_mtimes
        and "readings.parquet/part-" in caplog.text
    )
    assert run_pipeline(if_changed=True) == {"ash": 42, "elm": 40}
    assert [key for key, _ in get_model_ids() & initial_model_ids] == ["elm"]
