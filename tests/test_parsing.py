"""Test parsing of landed CSV and JSON files. All malformed inputs here are synthetic."""

import csv
from datetime import date

import pytest
from panelcast.plans import landed_files
from panelcast.sources import files, indicators, panel_files
from panelcast.sources.panel_csv import LINE_ORDER, scan_panel_csv
from panelcast.sources.store import load
from panelcast.sources.tables import MissingInputError
from tests import made_up
from tests.compare import assert_same_rows, to_tuples

CSV_LINE_CASES = {
    "2020-02-29,A,1.5": (None, "A", 1.5),
    '"2020-01-31","A, ""B""","-1e2"': (None, 'A, "B"', -100.0),
    "2020-01-31, A ,": (None, " A ", None),
    '2020-01-31,5" disk,NaN': (None, '5" disk', None),
    '2020-01-31,"""",""': (None, '"', None),
    "2020-01-31,A,1e999": (None, "A", None),
    f'2020-01-31,"{"ab, " * 20000}",.5': (None, "ab, " * 20000, 0.5),
    "2020-01-31,A": "field_count",
    "2020-01-31,A,1,": "field_count",
    '2020-01-31,A,"1': "field_count",
    '2020-01-31,"A"",1': "field_count",
    " ": "field_count",
    "date,country,co2_per_capita": "bad_date",
    "2021-02-29,A,1": "bad_date",
    "2020-1-31,A,1": "bad_date",
    "2020-01-31 ,A,1": "bad_date",
    ",,x": "bad_date",
    '2020-01-31,"",x': "no_country",
    **{
        f"2020-01-31,A,{text}": "bad_number"
        for text in (" 1", "1d", "nan", "Infinity", "0x10", "1e", ".", '"1,5"')
    },
}

VALID_BODIES = {
    ' [ 0 , [ {"value" : -1.5e2 , "date" : 1000} ] , "more" ]\n': [(1000, -150.0)],
    '[null,[{"date":"2001","value":null,"x":{"date":"no","value":"no"}}]]': [
        (2001, None)
    ],
    '[{},[{"date":"2001","value":1},{"date":"2001","value":0.1}]]': [
        (2001, 1.0),
        (2001, 0.1),
    ],
    '[{"page":1,"page":1},[{"date":"2001","value":1,"x":{"id":1,"id":2}}]]': [
        (2001, 1.0)
    ],
    '[{},[{"date":"soon","value":{"a":1,"a":2},"date":"2002","value":2}]]': [
        (2002, 2.0)
    ],
}
INVALID_BODIES = {
    "bad_body": [
        *[
            "",
            "null",
            "oops",
            "[{}]",
            '{"0":1,"1":[]}',
            "[{},[]",
            "[{},[],]",
            "[{},[{'date':'2001'}]]",
        ],
        *[
            made_up.make_response_body(("2001", 1)) + suffix
            for suffix in (" x", "]", ",1", ",1]", "[]")
        ],
        '[{},[{"date":"2001","value":NaN}]]',
    ],
    "no_records": [
        "[{},null]",
        "[{},[]]",
        '[{},{"date":"2001","value":1}]',
        '[{},"[{}]"]',
    ],
    "bad_record": [
        *[
            made_up.make_response_body(("2001", 1), (year, 1))
            for year in ("0999", 999, 10000, 2001.0, " 2001", "2001\n", None)
        ],
        *[
            made_up.make_response_body(("2001", value))
            for value in ("1", True, [1], {"value": 1})
        ],
        *[
            '[{},[{"date":"2001"}]]',
            '[{},[{"Date":"2001","value":1}]]',
            "[{},[null]]",
            "[{},[[]]]",
        ],
        '[{},[{"date":"2001","value":1,"value":"1"}]]',
    ],
}
BODY_CASES = VALID_BODIES | {
    body: verdict for verdict, bodies in INVALID_BODIES.items() for body in bodies
}


def test_parse_lines_returns_values_or_rejection_reason(spark):
    text = "\r\n".join(["date,country,co2_per_capita", *CSV_LINE_CASES])
    parsed_df = panel_files.parse_lines(
        made_up.make_dataframe(spark, "panel_files", [made_up.panel_file("a", text)])
    )
    assert {
        row.line_text: row.reason or (None, row.country, row.co2_per_capita)
        for row in parsed_df.collect()
    } == CSV_LINE_CASES


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('"country",temp_avg,"date",temp_avg\n\n\nA,1,2020-01-31,x', [(4, None, 1.0)]),
        ("Date,country\n2020-01-31,A\n", [(2, "bad_date", None)]),
        ("date, country\n2020-01-31,A\n", [(2, "no_country", None)]),
        ("\ndate,country\n", [(2, "field_count", None)]),
        ('date,"country\n2020-01-31,A', [(2, "field_count", None)]),
        ("", []),
    ],
)
def test_first_line_is_parsed_as_header(spark, text, expected):
    parsed_df = panel_files.parse_lines(
        made_up.make_dataframe(spark, "panel_files", [made_up.panel_file("a", text)])
    )
    assert to_tuples(parsed_df.select("line_no", "reason", "temp_avg")) == expected


def test_load_quarantines_invalid_lines_and_combine_reports_places_without_file(
    spark, awkward_dir, tmp_path
):
    landed_files.load_panel_files(spark, awkward_dir, str(tmp_path))
    quarantined_df = load(spark, f"{tmp_path}/checked_lines").filter(
        "verdict = 'quarantine'"
    )
    assert sorted(row.line_no for row in quarantined_df.collect()) == [
        6,
        7,
        8,
        9,
        10,
        11,
    ]
    landed_files.combine_series_files(spark, awkward_dir, str(tmp_path))
    skipped_df = load(spark, f"{tmp_path}/places_without_file")
    assert_same_rows(
        skipped_df, [("no_gdp",), ("gappy",), ("undated",), ('Not, a "key" ',)]
    )


def test_validate_responses_returns_records_or_rejection_reason(spark):
    fresh_session = spark.newSession()
    assert fresh_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    responses_df = made_up.make_dataframe(
        fresh_session,
        "indicator_responses",
        [made_up.make_response(body, body) for body in BODY_CASES],
    )
    validated_rows = indicators.validate_responses(responses_df).collect()
    assert {
        row.indicator_code: row.records or row.verdict for row in validated_rows
    } == BODY_CASES


def _read_stored_series(spark, index_df, base_dir):
    return panel_files.build_panel_from_place_files(
        index_df,
        files.read_panel_files(spark, str(next(base_dir.glob("series_files/files-*")))),
    )


def test_indicator_codes_round_trip_through_response_files(spark, tmp_path):
    codes = ["", ".", "_", "DEU", "deu", "A/B", ".json", "X" * 300]
    response_files = [(f"{code}.json", f"[{i}]") for i, code in enumerate(codes)]
    index_df = files.write_files(
        spark.createDataFrame(response_files, "file_name string, content string"),
        str(tmp_path),
    )
    responses_df = files.read_responses(spark, index_df.first().path.rpartition("/")[0])
    assert_same_rows(
        responses_df.selectExpr("indicator_code || '.json'", "body"), response_files
    )


def test_missing_panel_files_raise_or_return_empty(spark, tmp_path):
    with pytest.raises(MissingInputError):
        files.read_panel_files(spark, f"{tmp_path}/*.csv")
    assert (
        files.read_panel_files(spark, f"{tmp_path}/*.csv", on_missing="empty").count()
        == 0
    )


def test_large_csv_is_split_into_partitions_and_read_by_column_name(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [f'"Far, ""East""",junk,{i},{made_up.month_end(i)},NaN' for i in range(250)]
    header = "country,gdp_per_capita_x,temp_avg,date,co2_per_capita"
    (tmp_path / "all.csv").write_text(
        "\n".join([header, *lines, ",x,1,2020-01-31,2", "A,x,1,soon,2", "A,x,1"])
    )
    expected_rejections = {
        ",x,1,2020-01-31,2": "no_country",
        "A,x,1,soon,2": "bad_date",
        "A,x,1": "field_count",
    }
    scanned_df = scan_panel_csv(spark, str(tmp_path))
    assert scanned_df.rdd.getNumPartitions() > 3
    assert (
        dict(
            to_tuples(
                scanned_df.filter("reason IS NOT NULL").select("line_text", "reason")
            )
        )
        == expected_rejections
    )
    valid_df = scanned_df.filter("reason IS NULL").drop(
        "reason", "line_text", *LINE_ORDER
    )
    assert_same_rows(
        valid_df,
        [
            ('far,_"east"', made_up.month_end(n), None, None, float(n), None)
            for n in range(250)
        ],
    )
    assert (
        scan_panel_csv(spark, f"{tmp_path}/none.csv", on_missing="empty").dtypes
        == scanned_df.dtypes
    )

    (tmp_path / "other.csv").write_text(
        "country,gdp_per_capita_x,co2_per_capita,date,temp_avg\nB,x,1,2020-01-31,2"
    )
    reordered_df = scan_panel_csv(spark, str(tmp_path)).filter("series_key = 'b'")
    assert to_tuples(
        reordered_df["file_name", "line_no", "co2_per_capita", "temp_avg"]
    ) == [("other.csv", 2, 1.0, 2.0)]
