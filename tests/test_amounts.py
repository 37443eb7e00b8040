"""Test monetary sums against Python's Decimal arithmetic."""

import random
from decimal import Decimal

import pytest

from panelcast.functions.amounts import Bands, add, magnitude_band_mask


def exact_sum(amounts) -> float:
    return float(sum(Decimal(repr(amount)) for amount in amounts))


def make_low_precision_amounts(count: int) -> list[float]:
    rng = random.Random(count)
    return [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 8), rng.randint(0, 6))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("amounts", "all_short"),
    [
        (make_low_precision_amounts(500), True),
        ([999_999_999.999999] * 20_001, True),
        ([*make_low_precision_amounts(50), 1e9], False),
        ([0.1, 0.2, 1e-7], False),
        ([1.5e-322, 2.5e-321, 1e-315], False),
    ],
)
def test_totals_are_rounded_once(spark, amounts, all_short):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    bands = Bands.from_bits(
        df.selectExpr(f"bit_or({magnitude_band_mask('amount')})").first()[0]
    )
    assert bands.all_short == all_short
    total_expr = bands.join([f"sum({part})" for part in bands.split("amount")])
    assert df.selectExpr(total_expr).first()[0] == exact_sum(amounts)


def test_add_matches_decimal_arithmetic(spark):
    amounts = [*make_low_precision_amounts(600), 0.1, 0.2, 1e-7, 1e10]
    triples = list(zip(amounts, amounts[1:], amounts[2:]))
    rows = (
        spark.createDataFrame(triples, "a double, b double, c double")
        .selectExpr("*", add("a", "-b", "c"))
        .collect()
    )
    assert [total for *_, total in rows] == [
        exact_sum([a, -b, c]) for a, b, c, _ in rows
    ]
