"""Budget allocation over a small, fixed set of sectors, solved per row without a join, sort or shuffle."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct


class Slider(NamedTuple):
    """An inclusive range in millions, with a default for null values."""

    low: int
    high: int
    default: int


class Sector(NamedTuple):
    """A sector's weight (tons saved per million) and its spending bounds, given as numbers or column names."""

    name: str
    weight: float
    minimum: float | str = 0
    cap: float | str = "double('inf')"


# Dashboard sliders and the sectors they constrain.
SLIDERS = {
    "budget": Slider(50, 500, 165),
    "min_renewables": Slider(10, 200, 50),
    "min_buildings": Slider(10, 150, 30),
    "max_transport": Slider(20, 200, 80),
}
DASHBOARD_SECTORS = (
    Sector("renewables", 0.9, minimum="min_renewables"),
    Sector("transport", 0.7, cap="max_transport"),
    Sector("buildings", 0.85, minimum="min_buildings"),
    Sector("waste", 0.4),
)

# Default policy for plans that specify only a budget.
STANDARD_SECTORS = (
    Sector("renewables", 0.9, minimum=10),
    Sector("transport", 0.7, cap=40),
    Sector("buildings", 0.5, minimum=5),
    Sector("waste", 0.4),
)

_IN_RANGE = " AND ".join(
    f"{name} BETWEEN {slider.low} AND {slider.high}" for name, slider in SLIDERS.items()
)


def allocate_sectors(
    df: DataFrame, sectors: Sequence[Sector], is_valid: str = "budget IS NOT NULL"
) -> DataFrame:
    """Allocate each row's ``budget``, adding ``status`` and, if ``optimal``, the spend per sector and the ``impact``.

    The status is ``invalid`` unless ``is_valid`` is true, and ``infeasible`` if the bounds cannot be satisfied.
    """
    slack = "budget - ({})".format(
        " + ".join(f"double({sector.minimum})" for sector in sectors)
    )
    is_feasible = " AND ".join(
        [f"{slack} >= 0", *(f"{sector.minimum} <= {sector.cap}" for sector in sectors)]
    )
    spend_exprs, cumulative_headroom = {}, "0"
    for name, weight, minimum, cap in sorted(
        sectors, key=lambda sector: -sector.weight
    ):
        extra_spend = (
            f"greatest({slack} - ({cumulative_headroom}), 0)" if weight > 0 else "0"
        )
        spend_exprs[name] = f"least({cap}, double({minimum}) + {extra_spend})"
        cumulative_headroom += f" + {cap} - double({minimum})"
    return (
        df.selectExpr(
            "*",
            f"if({is_valid}, if({is_feasible}, 'optimal', 'infeasible'), 'invalid') AS status",
        )
        .selectExpr(
            "*",
            *[
                f"if(status = 'optimal', {spend_exprs[name]}, NULL) AS {name}"
                for name, *_ in sectors
            ],
        )
        .selectExpr(
            "*",
            " + ".join(f"{weight}D * {name}" for name, weight, *_ in sectors)
            + " AS impact",
        )
    )


def _fill_slider_defaults(requests: DataFrame) -> DataFrame:
    return requests.fillna({name: slider.default for name, slider in SLIDERS.items()})


def solve_requests(requests: DataFrame) -> DataFrame:
    """Solve each request, replacing its slider columns with the resulting allocation."""
    allocations = allocate_sectors(
        _fill_slider_defaults(requests), DASHBOARD_SECTORS, _IN_RANGE
    ).drop(*SLIDERS)
    return allocations.selectExpr(
        "*", "concat(CAST(impact AS decimal(9, 2)), ' tons') AS impact_text"
    )


def build_slider_grid(spark: SparkSession, step: int) -> DataFrame:
    """Build the Cartesian product of slider values, ``step`` apart, by decoding each combination from a row ID."""
    sizes = {
        name: (slider.high - slider.low) // step + 1 for name, slider in SLIDERS.items()
    }
    columns, stride = [], 1
    for name, size in sizes.items():
        columns.append(
            f"int({SLIDERS[name].low} + {step} * pmod(id DIV {stride}, {size})) AS {name}"
        )
        stride *= size
    return spark.range(math.prod(sizes.values())).selectExpr(*columns)


def sweep_sliders(requests: DataFrame, step: int = 10) -> DataFrame:
    """Solve every cell of the slider grid and count the distinct valid requests in each cell."""
    bucket_exprs = [
        f"{name} - pmod({name} - {slider.low}, {step}) AS {name}"
        for name, slider in SLIDERS.items()
    ]
    request_counts = (
        _fill_slider_defaults(requests)
        .filter(_IN_RANGE)
        .selectExpr("request_id", *bucket_exprs)
        .groupBy(*SLIDERS)
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    grid = build_slider_grid(requests.sparkSession, step).join(
        request_counts, list(SLIDERS), "left"
    )
    return allocate_sectors(grid, DASHBOARD_SECTORS).selectExpr(
        *SLIDERS, "status", "impact", "coalesce(n_requests, 0) AS n_requests"
    )
