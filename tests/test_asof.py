"""Test the as-of join against pandas, and the yearly lookup against the as-of join."""

import random
from datetime import date, timedelta

import pandas as pd
import pytest

from panelcast.operators.asof import asof_join
from panelcast.operators.enrich import (
    TOLERANCE,
    match_indicator,
    build_indicator_lookup,
)
from tests import made_up
from tests.compare import assert_same_rows


@pytest.mark.parametrize("chunked", [False, True])
@pytest.mark.parametrize(
    ("direction", "tolerance"),
    [("nearest", 3), ("nearest", None), ("backward", 5), ("forward", 5)],
)
def test_matches_pandas_merge_asof(spark, request, chunked, direction, tolerance):
    if chunked:
        request.getfixturevalue("tiny_chunks")
    rng = random.Random(1)
    left_pdf = pd.DataFrame(
        [(i, rng.choice("aaabcd"), rng.randrange(150)) for i in range(500)],
        columns=["id", "k", "t"],
    )
    records = [(i, rng.choice("aabce"), 10 * rng.randrange(15)) for i in range(50)]
    right_pdf = pd.DataFrame(records, columns=["no", "k", "t"])
    sorted_pdfs = left_pdf.sort_values("t"), right_pdf.sort_values(["t", "no"])
    expected = pd.merge_asof(
        *sorted_pdfs, on="t", by="k", direction=direction, tolerance=tolerance
    )

    input_dfs = map(spark.createDataFrame, (left_pdf, right_pdf))
    joined_df = asof_join(
        *input_dfs,
        "k",
        "t",
        tolerance=tolerance,
        direction=direction,
        right_order=["no"]
    )
    matches = expected.no.fillna(-1).astype(int)
    assert_same_rows(
        joined_df.selectExpr("id", "coalesce(match.no, -1)"), zip(expected.id, matches)
    )


@pytest.mark.parametrize(
    ("day", "records", "wanted"),
    [
        (3, [(1, 1.0), (5, 2.0)], 0),
        (2, [(1, 1.0), (1, 2.0)], 1),
        (4, [(5, 1.0), (5, 2.0)], 0),
        (5, [(5, 1.0), (5, 2.0)], 1),
        (2, [(1, None), (9, 2.5)], 0),
        (0, [(400, 1.0)], 0),
        (0, [(401, 1.0), (-401, 1.0)], None),
        (None, [(0, 1.0), (None, 1.0)], None),
    ],
)
def test_handles_ties_duplicates_nulls_and_tolerance(spark, day, records, wanted):
    def offset_to_date(offset):
        return None if offset is None else date(2020, 1, 1) + timedelta(offset)

    left_df = spark.createDataFrame([("a", offset_to_date(day))], "k string, day date")
    rows = [
        ("a", offset_to_date(offset), i, value)
        for i, (offset, value) in enumerate(records)
    ]
    right_df = spark.createDataFrame(rows, "k string, day date, no int, value double")
    joined_df = asof_join(
        left_df, right_df, "k", "day", tolerance=timedelta(days=400), right_order=["no"]
    )
    assert_same_rows(joined_df.select("match.no"), [(wanted,)])


def test_yearly_lookup_matches_asof_join_for_every_date(spark):
    years = {
        "dense": [2003, 2004, 2004, 2005, 2003],
        "sparse": [2001, 2004, 2008, 2008],
        "gap": [2002, 2004],
    }
    records_df = spark.createDataFrame(
        [
            (code, date(year, 12, 31), record_no, 1.0 * record_no)
            for code in years
            for record_no, year in enumerate(years[code], 1)
        ],
        "indicator_code string, year_end date, record_no int, amount double",
    )
    places_df = made_up.make_dataframe(
        spark,
        "places",
        [made_up.place(code, indicator_code=code) for code in [*years, "none"]],
    )
    dates_df = places_df.selectExpr(
        "series_key",
        "explode(sequence(DATE'1999-06-01', DATE'2011-06-01')) AS obs_date",
    )
    right_df = records_df.selectExpr(
        "indicator_code AS series_key", "year_end AS obs_date", "record_no"
    )
    expected_df = asof_join(
        dates_df,
        right_df,
        "series_key",
        "obs_date",
        tolerance=TOLERANCE,
        right_order=["record_no"],
    )
    actual_df = match_indicator(dates_df, build_indicator_lookup(places_df, records_df))
    columns = "series_key", "obs_date", "match.record_no"
    assert_same_rows(actual_df.select(*columns), expected_df.select(*columns))
