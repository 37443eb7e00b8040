"""Column names, constants and table schemas shared across the library."""

from datetime import date

TARGET = "co2_per_capita"
COVARIATES = ("gdp_per_capita", "temp_avg", "renewable_share")
MEASURES = (TARGET, *COVARIATES)

# Model input is WINDOW consecutive rows of FEATURES, in this order. Lags are measured in rows, not months.
LAGS = {"co2_lag_1": 1, "co2_lag_3": 3, "co2_lag_6": 6, "co2_lag_12": 12}
FEATURES = (*COVARIATES, *LAGS)
WINDOW = 12
N_INPUTS = WINDOW * len(FEATURES)

# The first TRAIN_PERCENT of a series' sequences form the training split; its last VALIDATION_PERCENT is validation-only.
TRAIN_PERCENT = 80
VALIDATION_PERCENT = 15
MIN_SERIES_ROWS = 22

# The reporting calendar covers every month-end in this range.
FIRST_MONTH_END = date(2000, 1, 31)
LAST_MONTH_END = date(2023, 11, 30)

# Named panels available for training. A panel can also be specified by path; see ``plans.inputs``.
FEED = "feed"
ENRICHED = "enriched"
OWN_FILES = "files"
CSV_PANEL_PREFIX = "csv:"

NETWORK_ARRAYS = ("input_w", "state_w", "gate_b", "dense_w", "dense_b", "out_w")

MEASURES_DDL = ", ".join(f"{name} double" for name in MEASURES)
PANEL_DDL = f"series_key string, obs_date date, {MEASURES_DDL}"
NETWORK_DDL = (
    ", ".join(f"{name} array<float>" for name in NETWORK_ARRAYS) + ", out_b float"
)
LINEAR_DDL = "intercept double, coefs array<double>"
SCALER_DDL = "means array<double>, scales array<double>"
_SAVE_DDL = "series_key string, folder string, saved_at timestamp_ntz"

TABLES = {
    "readings": f"report_id bigint, obs_date date, country string, {MEASURES_DDL}, received_at timestamp_ntz",
    "places": (
        "series_key string, indicator_code string, gdp_factor double, base_co2 double, "
        "profile_name string, held_out boolean, listed boolean"
    ),
    "baseline_profiles": (
        "profile_name string, co2_trend double, co2_swing double, co2_floor double, gdp_start double, "
        "gdp_trend double, temp_start double, temp_trend double, share_start double, share_trend double"
    ),
    "indicator_responses": (
        "response_id bigint, indicator_code string, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "panel_files": "file_id bigint, file_name string, written_at timestamp_ntz, csv_text string",
    "saved_models": f"model_id bigint, {_SAVE_DDL}, {NETWORK_DDL}",
    "saved_scalers": f"scaler_id bigint, {_SAVE_DDL}, {SCALER_DDL}",
    "budget_scenarios": "scenario_id bigint, series_key string, budget double",
    "scenario_sectors": (
        "line_id bigint, scenario_id bigint, sector string, weight double, min_spend double, max_spend double"
    ),
    "whatif_requests": (
        "request_id bigint, series_key string, requested_at timestamp_ntz, "
        "budget int, min_renewables int, min_buildings int, max_transport int"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}
