"""Tests for the training jobs' results, output files, and restart behavior."""

import logging
import math
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pytest
from panelcast.plans import end_to_end, evaluation
from panelcast.sources.model_store import ModelStore
from panelcast.sources.store import load
from panelcast.sources.tables import read_table
from tests import brute_force as slow
from tests import made_up
from tests.compare import assert_same_rows, get_file_mtimes


def _compute_mean_baseline_errors(history: slow.History) -> list[float]:
    mean = np.mean([sequence.y for sequence in history.train])
    return [sequence.y - mean for sequence in history.test]


def test_renders_chart_for_every_trained_series(spark, awkward_dir, tmp_path):
    chart_index = evaluation.render_holdout_charts(
        spark, awkward_dir, f"{tmp_path}/with space"
    ).collect()
    fits = slow.ridge_fits(awkward_dir)
    assert {row.series_key for row in chart_index} == fits.keys()
    assert len({row.path for row in chart_index}) == len(fits)
    for row in chart_index:
        svg = ElementTree.parse(row.path.removeprefix("file:"))
        lines = {
            line.get("id"): np.array(
                [point.split(",") for point in line.get("points").split()], dtype=float
            )
            for line in svg.iterfind(".//{*}polyline")
        }
        y = [sequence.y for sequence in fits[row.series_key].history.test]
        assert len(lines["actual"]) == len(lines["predicted"]) == max(len(y), 2)
        assert all(
            ((0, 0) <= line).all() and (line <= (800, 400)).all()
            for line in lines.values()
        )
        if len(set(y)) > 2:
            assert np.corrcoef(y, lines["actual"][:, 1])[0, 1] < -0.999


def test_rerun_trains_only_newly_listed_place(spark, tmp_path):
    readings = made_up.make_series("Alder", 40) + made_up.make_series("Birch", 40)
    data_dir = made_up.append_input_files(
        tmp_path / "in", readings=readings, indicator_responses=[]
    )
    models_by_run = []
    for key in ("alder", "birch"):
        made_up.append_input_files(
            tmp_path / "in", places=[made_up.place(key, listed=True)]
        )
        status_df = end_to_end.run_end_to_end(spark, data_dir, str(tmp_path))
        models_by_run.append(
            ModelStore.in_folder(spark, str(tmp_path))
            .models()
            .sort("series_key")
            .collect()
        )
    assert_same_rows(
        status_df.select("series_key", "status"),
        [("alder", "complete"), ("birch", "complete")],
    )
    assert (
        models_by_run[0] == models_by_run[1][:1]
        and load(spark, f"{tmp_path}/still_missing").isEmpty()
    )


def test_error_names_failed_stage_and_restart_skips_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def get_output_mtimes(name: str) -> dict[Path, int]:
        return get_file_mtimes(tmp_path / name)

    with pytest.raises(end_to_end.StageFailedError, match="load stage"):
        end_to_end.run_end_to_end(spark, f"{tmp_path}/nowhere", str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        end_to_end.StageFailedError, match="train stage"
    ):
        patch.setattr(ModelStore, "save", lambda *_: 1 / 0)
        end_to_end.run_end_to_end(spark, awkward_dir, str(tmp_path))

    csv_mtimes = get_output_mtimes("combined_csv")
    end_to_end.run_end_to_end(spark, awkward_dir, str(tmp_path))
    assert get_output_mtimes("combined_csv") == csv_mtimes and (
        model_mtimes := get_output_mtimes("models")
    )

    next(tmp_path.glob("combined_csv/*/_SUCCESS")).unlink()
    end_to_end.run_end_to_end(spark, awkward_dir, str(tmp_path))
    assert (
        any(tmp_path.glob("combined_csv/*/_SUCCESS"))
        and get_output_mtimes("models") == model_mtimes
    )
