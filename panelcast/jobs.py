"""Registry of jobs by name. Each job takes a SparkSession and an input directory, and returns a DataFrame."""

from panelcast.plans import (
    audits,
    budgets,
    dashboard,
    end_to_end,
    evaluation,
    features,
    forecasting,
    handover,
    landed_files,
    loading,
    long_series,
    results,
    training,
    upkeep,
)
from panelcast.streaming import landings, readings, whatif

JOBS = {
    job.__name__: job
    for job in (
        loading.build_enriched_panel,
        loading.build_panel_for_calendar,
        loading.export_series_files,
        loading.merge_delivery,
        loading.backfill_missing_series,
        loading.current_panel,
        loading.decode_indicator_responses,
        loading.asof_nearest_indicator,
        loading.baseline_series,
        loading.enriched_baseline_series,
        loading.fill_gaps_from_baseline,
        landed_files.load_panel_files,
        landed_files.load_landing_folder,
        landed_files.split_combined_file,
        landed_files.panel_file_rejects,
        landed_files.replace_series_from_files,
        landed_files.combine_series_files,
        audits.validate_readings,
        audits.series_name_variants,
        audits.missing_month_runs,
        audits.approx_reporting_series,
        audits.indicator_response_audit,
        audits.indicator_coverage,
        audits.missing_outputs,
        features.lag_features,
        features.enriched_feature_table,
        features.series_training_status,
        features.scaler_params,
        features.scaled_features,
        features.train_only_scaler,
        features.training_sequences,
        features.inference_windows,
        long_series.long_series_lags,
        long_series.long_series_sequences,
        long_series.train_long_series,
        long_series.asof_nearest_events,
        training.train_all_series,
        training.train_listed_series,
        training.train_from_written_panel,
        training.resume_training_after_stop,
        training.refresh_saved_models,
        training.ridge_window_fit,
        training.lag1_line_fit,
        training.descent_with_early_stopping,
        training.pooled_forecaster,
        training.fit_trend_and_season,
        training.learn_baseline_groups,
        evaluation.naive_benchmark_metrics,
        evaluation.lag1_holdout_metrics,
        evaluation.rolling_origin_backtest,
        evaluation.ridge_holdout_predictions,
        evaluation.approx_error_quantiles,
        evaluation.best_learner_per_series,
        evaluation.saved_model_holdout_metrics,
        evaluation.saved_model_feature_importance,
        evaluation.render_holdout_charts,
        forecasting.resolve_saved_models,
        forecasting.forecast_with_saved_models,
        forecasting.replay_forecast_history,
        forecasting.recursive_year_forecast,
        forecasting.driver_whatif_forecast,
        forecasting.drift_from_saved_scalers,
        forecasting.ridge_next_month_forecast,
        forecasting.forecast_intervals,
        budgets.allocate_budgets,
        budgets.scenario_impact,
        budgets.allocation_segments,
        budgets.scenario_budget_sweep,
        budgets.impact_frontier,
        budgets.mandate_and_cap_cost,
        budgets.pooled_budget_gain,
        budgets.whole_project_selection,
        budgets.standard_policy_plans,
        dashboard.dashboard_history,
        dashboard.yearly_emission_trend,
        dashboard.approx_measure_quantiles,
        dashboard.answer_whatif_requests,
        dashboard.slider_grid_sweep,
        dashboard.policy_brief,
        end_to_end.run_end_to_end,
        upkeep.apply_successive_deliveries,
        upkeep.retrain_changed_series,
        upkeep.restate_stored_gdp,
        results.refresh_stale_results,
        handover.publish_trained_models,
        handover.report_finished_run,
        readings.stream_current_panel,
        readings.stream_enrich_readings,
        readings.stream_next_month_forecast,
        landings.stream_panel_files,
        landings.stream_indicator_refresh,
        whatif.stream_whatif_answers,
    )
}
