"""Builders for small test input tables. All names, numbers and malformed text are synthetic."""

import calendar
import itertools
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.schema import MEASURES, TABLES

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2024, 3, 10, 12)
CSV_HEADER = "date,country,co2_per_capita,gdp_per_capita,temp_avg,renewable_share"

_id_counter = itertools.count(1)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(TABLES[table_name])
    )


def append_input_files(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table, atomically so that streaming readers never see a partial file."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"part-{next(_id_counter)}.parquet")
    return str(folder)


def month_end(month_offset: int) -> date:
    """Return the last day of the month that is ``month_offset`` months after January 2000."""
    year = 2000 + month_offset // 12
    month = month_offset % 12 + 1
    return date(year, month, calendar.monthrange(year, month)[1])


def make_reading(
    country, obs_date, co2=5.0, gdp=30000.0, temp=9.0, share=0.3, **others
) -> dict:
    values = dict(zip(MEASURES, (co2, gdp, temp, share)))
    return {
        "report_id": next(_id_counter),
        "country": country,
        "obs_date": obs_date,
        "received_at": BASE_TIMESTAMP,
        **values,
        **others,
    }


def make_series(country: str, months: int, start: int = 0, **overrides) -> list[dict]:
    """Generate monthly readings with trend, seasonality and noise; ``overrides`` sets columns to constant values."""
    rng = random.Random(country)
    rows = []
    for month_offset in range(start, start + months):
        seasonality = math.sin(2 * math.pi * (month_offset + 1) / 12)
        co2 = (
            4
            + len(country) % 5
            - 0.004 * month_offset
            + 0.6 * seasonality
            + rng.gauss(0, 0.05)
        )
        covariates = (
            30000 + 40 * month_offset + rng.gauss(0, 300),
            9 - 6 * seasonality + rng.gauss(0, 1),
            0.2 + rng.random() / 50,
        )
        rows.append(
            make_reading(country, month_end(month_offset), co2, *covariates) | overrides
        )
    return rows


def place(series_key: str, **others) -> dict:
    return {"series_key": series_key, "held_out": False, "listed": False, **others}


def make_response_body(*records: tuple) -> str:
    return json.dumps(
        [{"page": 1}, [{"date": year, "value": value} for year, value in records]]
    )


def make_response(code: str, text: str | None, **others) -> dict:
    defaults = {
        "response_id": next(_id_counter),
        "fetched_at": BASE_TIMESTAMP,
        "http_status": 200,
    }
    return {**defaults, "indicator_code": code, "body": text, **others}


def csv_text(readings: list[dict]) -> str:
    lines = [
        ",".join(str(row[name]) for name in ("obs_date", "country", *MEASURES))
        for row in readings
    ]
    return "\n".join([CSV_HEADER, *lines]) + "\n"


def panel_file(series_key: str, text: str, **others) -> dict:
    defaults = {"file_id": next(_id_counter), "written_at": BASE_TIMESTAMP}
    return {
        **defaults,
        "file_name": f"{series_key}_timeseries.csv",
        "csv_text": text,
        **others,
    }


def network(series_key: str, units: int = 3, dense: int = 2, **others) -> dict:
    rng = random.Random(series_key)
    sizes = {
        "input_w": 28 * units,
        "state_w": 4 * units**2,
        "gate_b": 4 * units,
        "dense_w": units * dense,
    }
    weights = {
        name: [rng.uniform(-0.6, 0.6) for _ in range(size)]
        for name, size in sizes.items()
    }
    weights |= {"dense_b": [0.5] * dense, "out_w": [0.7] * dense, "out_b": 4.0}
    return {
        "model_id": next(_id_counter),
        "series_key": series_key,
        "folder": "models",
        "saved_at": BASE_TIMESTAMP,
        **weights,
        **others,
    }


def scaler(series_key: str, **others) -> dict:
    values = {
        "means": [31000.0, 9.0, 0.2, 5.0, 5.0, 5.0, 5.0],
        "scales": [2000.0, 5.0, 0.1, 2.0, 2.0, 2.0, 2.0],
    }
    return {
        "scaler_id": next(_id_counter),
        "series_key": series_key,
        "folder": "models",
        "saved_at": BASE_TIMESTAMP,
        **values,
        **others,
    }


def make_sector_line(scenario_id: int, weight, min_spend=None, max_spend=None) -> dict:
    bounds = {"weight": weight, "min_spend": min_spend, "max_spend": max_spend}
    return {
        "line_id": next(_id_counter),
        "scenario_id": scenario_id,
        "sector": "works",
        **bounds,
    }


def make_request(**others) -> dict:
    return {"request_id": next(_id_counter), "requested_at": BASE_TIMESTAMP, **others}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build a full set of input tables with many nulls, ties, duplicates, special characters and malformed values."""
    rng = random.Random(7)
    return {
        "readings": _make_edge_case_readings(rng),
        "places": _make_edge_case_places(),
        "baseline_profiles": _make_profiles(),
        "indicator_responses": _make_edge_case_responses(),
        "panel_files": _make_edge_case_files(),
        **_make_edge_case_saved_models(),
        **_make_edge_case_scenarios(rng),
        "whatif_requests": _make_edge_case_requests(rng),
        "events": _make_edge_case_events(rng),
    }


EDGE_CASE_NAMES = [
    'Île d\'Or, "Old"',
    "a/b=c%",
    "Trailing ",
    " ",
    "#tag",
    "two\nlines",
    "cr\rname",
    "back\\slash",
    "<&>",
]


def _make_edge_case_readings(rng: random.Random) -> list[dict]:
    rows = (
        make_series("Alder Vale", 120)
        + make_series("Birch", 90, start=200)
        + make_series("Cedar", 70)
        + make_series("Dune", 64)
    )
    rows += make_series(
        "Flat", 60, co2_per_capita=0.1, renewable_share=0.1
    ) + make_series("Zero", 50, co2_per_capita=0.0)
    rows += make_series("No Gdp", 50, gdp_per_capita=None)
    rows += [
        row
        for n in (1, 13, 21, 22, 23, 24, 25, 26, 27, 28)
        for row in make_series(f"Short {n}", n)
    ]
    rows += [row for name in EDGE_CASE_NAMES for row in make_series(name, 30)]
    for row in make_series("Gappy", 150):
        if rng.random() < 0.9:
            invalid_values = (
                {rng.choice(MEASURES): rng.choice([None, NAN, INF, -INF])}
                if rng.random() < 0.06
                else {}
            )
            rows.append(row | invalid_values)
    for _ in range(400):
        received_at = BASE_TIMESTAMP + timedelta(
            days=rng.choice([-3000, -900, 0, 0, 1])
        )
        name = rng.choice(["ALDER VALE", "alder_vale", "Alder Vale"])
        rows.append(
            make_reading(
                name,
                month_end(rng.randrange(6)),
                rng.choice([4.0, 4.5, NAN, -1.0]),
                received_at=received_at,
            )
        )
    rows += [
        make_reading(None, month_end(1)),
        make_reading("", month_end(1)),
        make_reading("Undated", None),
        make_reading(None, None),
    ]
    rows += [
        make_reading("Cedar", day, share=31.0)
        for day in (date(2004, 7, 1), date(2003, 7, 2), date(1999, 12, 31))
    ]
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def _make_edge_case_places() -> list[dict]:
    return [
        place(
            "alder_vale",
            indicator_code="AAA",
            base_co2=7.0,
            profile_name="steady",
            listed=True,
        ),
        place(
            "birch",
            indicator_code="AAA",
            gdp_factor=1.2,
            profile_name="falling",
            held_out=True,
            listed=True,
        ),
        place("cedar", indicator_code="SPARSE", gdp_factor=0.9, profile_name="unknown"),
        place(
            "dune", indicator_code="SPOILED", gdp_factor=2.0, profile_name="floorless"
        ),
        place("no_gdp", indicator_code="AAA", listed=True),
        place("gappy", indicator_code="NEVER", profile_name="steady"),
        place("short_25", listed=True),
        place("undated", listed=True),
        place("emptied", listed=True),
        place('Not, a "key" ', profile_name="steady"),
    ]


def _make_profiles() -> list[dict]:
    columns = StructType.fromDDL(TABLES["baseline_profiles"]).names
    rows = [
        ("steady", 0.01, 0.2, 0.0, 20000.0, 400.0, 8.0, 0.03, 0.1, 0.05),
        ("falling", -0.4, 0.3, 0.5, 9000.0, 100.0, 3.0, 0.01, 0.2, -0.02),
        ("floorless", -0.4, 0.0, None, 9000.0, 100.0, 3.0, 0.01, 0.2, 0.0),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_edge_case_responses() -> list[dict]:
    earlier = BASE_TIMESTAMP - timedelta(days=1)
    yearly_records = [
        (str(year), None if year % 5 == 2 else 1000.5 * (year - 1980))
        for year in range(2020, 1999, -1)
    ]
    rows = [
        make_response("AAA", make_response_body(("2001", 1.0))),
        make_response(
            "AAA", make_response_body(*yearly_records, (2003, 7), ("2003", 8e3))
        ),
        make_response("AAA", "<html>busy</html>", http_status=503, fetched_at=earlier),
        make_response(
            "SPARSE",
            make_response_body(
                ("2004", 4.0),
                ("2003", 3.0),
                ("2003", 3.5),
                ("2004", 4.5),
                ("1998", 1.0),
            ),
        ),
        make_response("SPOILED", make_response_body(("2001", 1.0)), fetched_at=earlier),
        make_response("SPOILED", make_response_body(("2001", 1.0), ("2002Q1", 2.0))),
        make_response("CUT", make_response_body(("2001", 1.0))[:-3]),
        make_response("NONE", "[{}, null]"),
        make_response("SLOW", None, http_status=None),
    ]
    return rows + rows[1:4]


def _make_edge_case_files() -> list[dict]:
    earlier = BASE_TIMESTAMP - timedelta(days=1)
    malformed_lines = [
        "country,extra,date,temp_avg,co2_per_capita,temp_avg",
        "Cedar,x,2001-01-31,1.5,2e0,junk",
        '"Cedar",,2001-01-31,NaN,,',
        "",
        '"Far, ""East"" ",x,"2001-02-28","-.5",+3.,',
        '"Open,x,2001-02-28,1,1,1',
        "Cedar,x,2001-02-30,1,1,1",
        ",x,2001-03-31,1,1,1",
        "Cedar,x,2001-03-31, 1,1,1",
        "Cedar,x,2001-03-31,1",
    ]
    return [
        panel_file(
            "alder_vale", csv_text(make_series("Alder Vale", 9)), written_at=earlier
        ),
        panel_file(
            "alder_vale",
            csv_text(make_series("Alder Vale", 80) + make_series("ALDER VALE", 3)),
        ),
        panel_file("birch", csv_text(make_series("Birch", 60)).replace("\n", "\r\n")),
        panel_file(
            "cedar",
            "\n".join([*malformed_lines, malformed_lines[0], malformed_lines[1]]),
        ),
        panel_file("short_25", csv_text(make_series("Short 25", 25))),
        panel_file("emptied", csv_text(make_series("Emptied", 5))),
        panel_file("emptied", ""),
        panel_file("dune", CSV_HEADER),
        panel_file(
            "group-x",
            csv_text(make_series("Birch", 4) + make_series("Newcomer", 4)),
            written_at=earlier,
        ),
    ]


def _make_edge_case_saved_models() -> dict[str, list[dict]]:
    valid_keys = [
        "alder_vale",
        "gappy",
        "flat",
        "zero",
        "short_23",
        "short_24",
        "short_25",
        "short_27",
        "gone",
    ]
    models = [
        network("alder_vale", 2),
        *map(network, valid_keys),
        network("birch", 5, 3, folder="."),
    ]
    scalers = [
        *map(scaler, valid_keys),
        scaler("birch", folder="."),
        scaler("birch", scales=[1.0] * 7),
    ]
    models += [
        network("cedar"),
        network("cedar", folder="."),
        network("attic", folder="old"),
    ]
    scalers += [scaler("cedar", folder="."), scaler("lone")]
    invalid_weights = [
        {"out_b": NAN},
        {"state_w": None},
        {"out_w": [0.1, None]},
        {"gate_b": [0.0] * 13},
        {"dense_b": []},
    ]
    for key, overrides in zip(
        ["dune", "short_26", "short_28", "#tag", "<&>"], invalid_weights
    ):
        models += [network(key), network(key, **overrides)]
        scalers.append(scaler(key))
    for key, overrides in {
        "_": {"scales": [0.0] * 7},
        "trailing_": {"means": [1.0] * 6},
        "x": {"means": None},
    }.items():
        models.append(network(key))
        scalers.append(scaler(key, **overrides))
    return {"saved_models": models, "saved_scalers": scalers}


def _make_edge_case_scenarios(rng: random.Random) -> dict[str, list[dict]]:
    budgets = [None, NAN, INF, -5.0, 0.0, 10.0, 40.0, 40.0, 75.25, 120.0, 300.0]
    scenarios = [{"scenario_id": 1, "series_key": "birch", "budget": 700.0}]
    lines = [
        make_sector_line(
            1, rng.choice([0.2, 0.5, 0.5, 0.9, -0.1]), None, rng.randrange(40) / 4
        )
        for _ in range(300)
    ]
    for scenario_id in range(2, 120):
        if scenario_id < 115:
            key = rng.choice(
                ["birch", "birch", "Birch", "cedar", f"place_{scenario_id}", None]
            )
            scenarios.append(
                {
                    "scenario_id": scenario_id,
                    "series_key": key,
                    "budget": rng.choice(budgets),
                }
            )
        for _ in range(rng.randrange(7)):
            weight = rng.choice([None, NAN, INF, -0.5, 0.0, 0.25, 0.5, 0.5, 1.0, 1.25])
            cap = rng.choice([None, NAN, -INF, 5.0, 10.0, 20.5, 30.0, 60.0])
            lines.append(
                make_sector_line(
                    scenario_id,
                    weight,
                    rng.choice([None, None, NAN, -2.0, 0.0, 5.0, 10.0]),
                    cap,
                )
            )
    return {"budget_scenarios": scenarios, "scenario_sectors": lines}


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    rows = [
        make_request(
            series_key=rng.choice(["alder_vale", "birch", "Birch", None]),
            requested_at=BASE_TIMESTAMP - timedelta(minutes=20 * rng.randrange(40)),
            budget=rng.choice([None, 49, 50, 80, 165, 499, 500, 2_000_000_000]),
            min_renewables=rng.choice([None, 10, 50, 200, 2_000_000_000]),
            min_buildings=rng.choice([None, 10, 31, 150, 2_000_000_000]),
            max_transport=rng.choice([None, 20, 85, 200, -2_000_000_000]),
        )
        for _ in range(300)
    ]
    return rows + rng.choices(rows, k=40)


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    timestamps = [
        BASE_TIMESTAMP + timedelta(hours=3 * step, microseconds=micros)
        for step in range(-30, 30)
        for micros in (0, 1)
    ]
    rows = [
        {
            "event_id": rng.randrange(200),
            "ts": rng.choice([None, *timestamps]),
            "user_id": rng.choice([1, 1, 1, 2, 3, 4, None]),
            "event_type": rng.choice(["purchase", "click", "click", "Purchase", None]),
            "value": rng.choice([None, NAN, INF, *range(20)]),
        }
        for _ in range(700)
    ]
    near_duplicates = [
        row | {"value": rng.choice([None, NAN, 3.5])}
        for row in rng.choices(rows, k=150)
    ]
    hot_key_event = {"event_id": 5, "ts": BASE_TIMESTAMP, "user_id": 1, "value": 1.0}
    return (
        rows
        + near_duplicates
        + [
            hot_key_event | {"event_type": "click"},
            hot_key_event | {"event_type": "purchase"},
        ]
        * 150
    )
