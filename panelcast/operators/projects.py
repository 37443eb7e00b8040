"""All-or-nothing project selection: a 0/1 knapsack per scenario, guaranteed to reach 95% of the optimum at any size.

A project is a capped budget line; selecting it raises its spend from the minimum to the cap. Over the projects that
fit the budget, the fractional relaxation gives an upper ``bound`` on the gain, and the optimum is at least half of it.

Greedy selection by weight often comes within 5% of the bound, in which case it is accepted. Any other scenario is
reduced, following Ibarra and Kim (1975), to a problem whose size is independent of the number of projects:

* small projects are bundled in funding order, which loses at most one bundle, or 2% of the optimal gain;
* large projects are bucketed into classes of similar gain, and each class keeps only its cheapest projects, as many
  as fit within the bound, which loses at most 1%;
* dynamic programming over these items, using rounded gains, loses at most 1.5%.
"""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pandas_udf

from panelcast.functions.amounts import add
from panelcast.kernels.knapsack import solve_knapsack
from panelcast.operators.allocation import (
    INVALID_BOUNDS_COUNTS,
    FUNDING_LADDER,
    IS_FEASIBLE,
    build_line_ladders,
)
from panelcast.operators.ladders import Ladders
from panelcast.session import checkpoint, repartition_across_cores

# The greedy solution is accepted if it reaches this fraction of the upper bound.
TARGET_APPROXIMATION_RATIO = 0.955

# Gains are fractions of the upper bound. SMALL_PROJECT_SHARE is both the small-project threshold and the bundle width.
SMALL_PROJECT_SHARE = 0.005
CLASS_RATIO = 1.01
ROUNDING_LOSS = 0.0075

# Maximum number of large projects, and of items overall, in any solution within the upper bound.
MAX_LARGE_CHOSEN = math.ceil(1 / SMALL_PROJECT_SHARE)
MAX_CHOSEN = 2 * MAX_LARGE_CHOSEN + 1


def select_projects(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the lines of feasible scenarios with a ``chosen`` flag and ``spend`` (cap if chosen, else minimum)."""
    ladders = build_line_ladders(lines)
    scored = checkpoint(_rate(ladders, lines, budgets))
    solutions = _solve_scenarios(
        _build_candidate_items(scored.where("is_open AND share > 0"))
    )
    is_picked = "share > 0 AND array_contains(picked, struct(is_bundle, item_no))"
    return (
        ladders.look_up(scored, solutions)
        .withColumn("chosen", expr(f"if(is_open, {is_picked}, is_greedy_pick)"))
        .selectExpr(
            "line_id", "scenario_id", "chosen", "if(chosen, cap, minimum) AS spend"
        )
    )


def _rate(ladders: Ladders, lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Annotate each line with the greedy decision and its item in the reduced problem.

    ``is_open`` marks scenarios where the greedy solution misses the target ratio and the knapsack solver is needed.
    """
    df = (
        ladders.attach(
            ladders.with_rungs(
                ladders.place(lines), FUNDING_LADDER, total=INVALID_BOUNDS_COUNTS
            ),
            budgets,
        )
        .where(IS_FEASIBLE)
        .selectExpr(
            "*",
            f"{add('budget', '-min_total')} AS slack",
            f"{add('top', '-minimum')} AS room",
        )
        .selectExpr(
            "*",
            "if(room <= slack, room, 0) AS cost",
            "if(room <= slack, top, minimum) AS affordable",
        )
    )
    df = ladders.with_rungs(df, {"whole_": ("minimum", "affordable")}).selectExpr(
        "*", "cost > 0 AND whole_to_total <= budget AS is_greedy_pick"
    )
    gain_exprs = {
        "bound": "weight * least(cost, greatest(budget - whole_from_total, 0))",
        "greedy_gain": "if(is_greedy_pick, weight * cost, 0)",
    }
    df = ladders.with_sums(df, total=gain_exprs).selectExpr(
        "*",
        f"greedy_gain < {TARGET_APPROXIMATION_RATIO} * bound AS is_open",
        "coalesce(try_divide(weight * cost, bound), 0) AS share",
    )
    df = df.selectExpr(
        "*", f"is_open AND share > 0 AND share < {SMALL_PROJECT_SHARE} AS is_small"
    )
    df = ladders.with_sums(df, before={"small_before": "if(is_small, share, 0)"})
    cols = [
        "line_id",
        "scenario_id",
        "weight",
        "minimum",
        "cap",
        "slack",
        "cost",
        "share",
        "is_greedy_pick",
        "is_open",
    ]
    # Once higher-ranked small projects reach the upper bound, the budget is exhausted, so later ones are not bundled.
    return df.selectExpr("*", "is_small AND small_before < 1 AS is_bundle").selectExpr(
        *cols,
        "is_bundle",
        f"if(is_bundle, floor(small_before / {SMALL_PROJECT_SHARE}), line_id) AS item_no",
    )


def _build_candidate_items(projects: DataFrame) -> DataFrame:
    """Return small-project bundles and pruned large projects: at most about 21,000 items per scenario of any size."""
    item_keys = ["scenario_id", "slack", "is_bundle", "item_no"]
    bundles = (
        projects.where("is_bundle")
        .groupBy(item_keys)
        .agg(F.sum("cost").alias("cost"), F.sum("share").alias("share"))
    )
    large_projects = (
        projects.where(f"share >= {SMALL_PROJECT_SHARE}")
        .selectExpr("*", f"floor(log({CLASS_RATIO}, share)) AS gain_class")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY scenario_id, gain_class ORDER BY cost, line_id) AS rank",
        )
        .where(
            f"rank <= {MAX_LARGE_CHOSEN} AND (rank - 1) * pow({CLASS_RATIO}, gain_class) < 1"
        )
    )
    return bundles.unionByName(large_projects.select(bundles.columns))


def _solve_scenarios(items: DataFrame) -> DataFrame:
    """Solve each scenario's reduced knapsack problem and return the selected items in ``picked``."""

    @pandas_udf("array<boolean>")
    def select_items(
        costs: pd.Series, shares: pd.Series, slacks: pd.Series
    ) -> pd.Series:
        return pd.Series(map(_solve_knapsack, costs, shares, slacks), dtype=object)

    return (
        repartition_across_cores(items, "scenario_id")
        .groupBy("scenario_id")
        .agg(
            expr("max(slack) AS slack"),
            expr(
                "sort_array(collect_list(struct(is_bundle, item_no, cost, share))) AS items"
            ),
        )
        .withColumn("is_picked", select_items("items.cost", "items.share", "slack"))
        .selectExpr("scenario_id", "filter(items, (item, i) -> is_picked[i]) AS items")
        .selectExpr(
            "scenario_id",
            "transform(items, item -> struct(item.is_bundle, item.item_no)) AS picked",
        )
    )


def _solve_knapsack(costs: np.ndarray, shares: np.ndarray, slack: float) -> np.ndarray:
    n_levels = math.ceil(min(len(costs), MAX_CHOSEN) / ROUNDING_LOSS)
    # Scale amounts to integers, which doubles add exactly, so rounding cannot reject projects that just fit the budget.
    exact_amounts = (
        [Fraction(str(amount)) for amount in (slack, *costs)]
        if math.isfinite(slack)
        else []
    )
    common_denominator = math.lcm(*(amount.denominator for amount in exact_amounts))
    if exact_amounts and exact_amounts[0] * common_denominator < 2**52:
        slack, *costs = (float(amount * common_denominator) for amount in exact_amounts)
    return solve_knapsack(
        np.asarray(costs), (shares * n_levels).astype(int), slack, n_levels
    )
