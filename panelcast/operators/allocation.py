"""Allocate budgets across spending lines to maximise CO2 reduction.

A single budget with a minimum and cap per line is a linear programme with a greedy solution: every line gets its
minimum, and the remainder goes to the lines with the highest reduction per unit, each up to its cap. The budget left
for a line follows from a running sum, so all scenarios are solved together and a very large one is split across tasks.
The sums are exact, so a scenario's feasibility and the lines it funds never depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from panelcast.functions.amounts import add
from panelcast.functions.cleaning import finite_or_null
from panelcast.operators.ladders import Ladders
from panelcast.session import checkpoint

FUNDING_ORDER = ("-weight", "line_id")

FUNDING_LADDER = {"": ("minimum", "top")}
INVALID_BOUNDS_COUNTS = {"n_bad_bounds": "int(minimum > cap)"}
IS_FEASIBLE = "n_bad_bounds = 0 AND min_total <= budget"


def _optimal_spend_expr(
    budget: str, prefix: str = "", between: str | None = None
) -> str:
    """Build the SQL for a line's optimal spend by comparing the budget with the line's cumulative spend range."""
    between = between or f"{prefix}minimum + ({budget} - {prefix}from_total)"
    return f"""CASE
        WHEN {budget} <= {prefix}from_total THEN {prefix}minimum
        WHEN {budget} >= {prefix}to_total THEN {prefix}top
        ELSE least({prefix}top, {between})
    END"""


def build_line_ladders(lines: DataFrame, by: str = "scenario_id") -> Ladders:
    """Configure per-group running sums of line minimums and caps, in funding order."""
    return Ladders(lines, by, FUNDING_ORDER, amounts=["minimum", "cap"])


def clean_lines(sectors: DataFrame) -> DataFrame:
    """Return lines with non-null ``weight``, ``minimum``, ``cap`` (infinite if unset) and ``top``, the maximum useful spend."""
    return sectors.select(
        "line_id",
        "scenario_id",
        "sector",
        coalesce(finite_or_null("weight"), lit(0.0)).alias("weight"),
        coalesce(finite_or_null("min_spend"), lit(0.0)).alias("minimum"),
        coalesce(finite_or_null("max_spend"), lit(float("inf"))).alias("cap"),
    ).selectExpr("*", "if(weight > 0, cap, minimum) AS top")


def clean_budgets(scenarios: DataFrame) -> DataFrame:
    """Replace non-finite ``budget`` values with null."""
    return scenarios.withColumn("budget", finite_or_null("budget"))


def fund_lines(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Inner-join lines to their scenarios and add ``is_feasible`` and the optimal ``spend`` (null if infeasible)."""
    groups = build_line_ladders(lines)
    ranked = groups.with_rungs(
        groups.place(lines), FUNDING_LADDER, total=INVALID_BOUNDS_COUNTS
    )
    spend_expr = _optimal_spend_expr(
        "budget", between=add("budget", "-from_total", "minimum")
    )
    return groups.release(groups.attach(ranked, budgets)).selectExpr(
        "*",
        f"({IS_FEASIBLE}) IS TRUE AS is_feasible",
        f"if({IS_FEASIBLE}, {spend_expr}, NULL) AS spend",
    )


def build_allocation_table(funded_lines: DataFrame) -> DataFrame:
    """Return each line's ``status``, ``spend`` and resulting ``reduction``."""
    return funded_lines.selectExpr(
        "line_id",
        "scenario_id",
        "sector",
        "if(is_feasible, 'optimal', 'infeasible') AS status",
        "spend",
        "weight * spend AS reduction",
    )


def summarise_scenarios(funded_lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Summarise every scenario, even without lines: its failure reason or, if ``optimal``, ``impact`` and ``budget_used``."""
    totals = funded_lines.groupBy("scenario_id").agg(
        expr("count(*) AS n_lines"),
        expr("max(min_total) AS min_total"),
        expr("max(n_bad_bounds) AS n_bad_bounds"),
        expr("sum(weight * spend) AS impact"),
        expr("sum(spend) AS budget_used"),
    )
    status_expr = """CASE
        WHEN budget IS NULL THEN 'no_budget'
        WHEN n_bad_bounds > 0 THEN 'bad_bounds'
        WHEN coalesce(min_total, 0) > budget THEN 'mandates_exceed_budget'
        ELSE 'optimal'
    END"""
    return (
        budgets.join(totals, "scenario_id", "left")
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *budgets.columns,
            "coalesce(n_lines, 0) AS n_lines",
            "coalesce(min_total, 0) AS min_total",
            "status",
            "if(status = 'optimal', coalesce(impact, 0), NULL) AS impact",
            "if(status = 'optimal', coalesce(budget_used, 0), NULL) AS budget_used",
        )
    )


def build_spend_segments(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return each scenario's funded lines as contiguous cumulative spend segments, in display order."""
    funded_lines = checkpoint(
        fund_lines(lines, budgets)
        .filter("spend > 0")
        .select("scenario_id", "line_id", "sector", "spend")
    )
    groups = Ladders(funded_lines, "scenario_id", ["line_id"], amounts=["spend"])
    return groups.with_rungs(
        groups.place(funded_lines), {"": ("0D", "spend")}, before={"n_before": "1"}
    ).selectExpr(
        "scenario_id",
        "n_before + 1 AS segment_no",
        "line_id",
        "sector",
        "spend",
        "from_total AS start_at",
        "to_total AS end_at",
    )


def sweep_budgets(
    lines: DataFrame, scenarios: DataFrame, budget_levels: Sequence[int]
) -> DataFrame:
    """Compute every scenario's optimal impact at each trial budget.

    The funding order does not depend on the budget, so lines are ranked once rather than duplicated per level.
    """
    groups = build_line_ladders(lines)
    ranked = groups.with_rungs(
        groups.place(lines), FUNDING_LADDER, total=INVALID_BOUNDS_COUNTS
    )
    impact_exprs = ", ".join(
        f"sum(weight * {_optimal_spend_expr(str(level))})" for level in budget_levels
    )
    scenario_impacts = ranked.groupBy("scenario_id").agg(
        *[F.max(name).alias(name) for name in ("min_total", "n_bad_bounds")],
        expr(f"array({impact_exprs}) AS impacts"),
    )
    is_feasible = (
        "coalesce(n_bad_bounds, 0) = 0 AND coalesce(min_total, 0) <= trial_budget"
    )
    return (
        scenarios.join(scenario_impacts, "scenario_id", "left")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, budget_levels))})) AS (level_no, trial_budget)",
        )
        .selectExpr(
            "scenario_id",
            "trial_budget",
            f"if({is_feasible}, 'optimal', 'infeasible') AS status",
            f"if({is_feasible}, coalesce(impacts[level_no], 0), NULL) AS impact",
        )
    )


def compute_efficient_frontier(lines: DataFrame) -> DataFrame:
    """Compute the breakpoints of each scenario's optimal impact-versus-budget curve, one per line whose spend can increase."""
    groups = build_line_ladders(lines)
    ranked = groups.with_rungs(
        groups.place(lines),
        FUNDING_LADDER,
        before={
            "steps_before": "int(top > minimum)",
            "gain_before": "weight * (top - minimum)",
        },
        total={**INVALID_BOUNDS_COUNTS, "min_impact": "weight * minimum"},
    )
    return ranked.filter(
        "n_bad_bounds = 0 AND top > minimum AND from_total < double('inf')"
    ).selectExpr(
        "scenario_id",
        "steps_before + 1 AS step_no",
        "line_id",
        "weight",
        "from_total AS from_budget",
        "min_impact + gain_before AS from_impact",
        "nullif(to_total, double('inf')) AS to_budget",
    )


def compute_constraint_costs(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute each feasible scenario's marginal weight and optimal impact: as given, without mandates and without caps."""
    groups = build_line_ladders(lines)
    relaxed = lines.selectExpr(
        "*",
        "least(minimum, 0) AS free_minimum",
        "if(weight > 0, cap, free_minimum) AS free_top",
    )
    bounds_by_prefix = {**FUNDING_LADDER, "free_": ("free_minimum", "free_top")}
    ranked = groups.with_rungs(
        groups.place(relaxed), bounds_by_prefix, total=INVALID_BOUNDS_COUNTS
    )
    return (
        groups.attach(ranked, budgets)
        .filter(IS_FEASIBLE)
        .selectExpr("*", f"{_optimal_spend_expr('budget')} AS spend")
        .groupBy("scenario_id")
        .agg(
            expr("sum(weight * spend) AS impact"),
            expr(
                f"sum(weight * {_optimal_spend_expr('budget', 'free_')}) AS impact_no_mandates"
            ),
            expr(
                "sum(weight * minimum) + max(greatest(weight, 0) * (budget - min_total)) AS impact_no_caps"
            ),
            expr("max(if(weight > 0 AND spend < cap, weight, 0)) AS marginal_weight"),
        )
    )


def compute_pooling_gain(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compare, per place, the impact of solving its feasible scenarios separately and with one pooled budget."""
    budgets = budgets.filter("series_key IS NOT NULL")
    funded_lines = checkpoint(
        fund_lines(lines, budgets).drop("sector", "from_total", "to_total", "budget")
    )
    place_totals = (
        summarise_scenarios(funded_lines, budgets)
        .filter("status = 'optimal'")
        .groupBy("series_key")
        .agg(
            expr("count(*) AS n_scenarios"),
            expr("sum(budget) AS total_budget"),
            expr("sum(impact) AS separate_impact"),
        )
    )
    feasible_lines = funded_lines.filter("is_feasible").select(
        "series_key", "line_id", "weight", "minimum", "cap", "top"
    )
    groups = build_line_ladders(feasible_lines, by="series_key")
    ranked = groups.with_rungs(groups.place(feasible_lines), FUNDING_LADDER)
    pooled_impacts = (
        groups.attach(ranked, place_totals.select("series_key", "total_budget"))
        .groupBy("series_key")
        .agg(
            expr(
                f"sum(weight * {_optimal_spend_expr('total_budget')}) AS pooled_impact"
            )
        )
    )
    return (
        place_totals.drop("slack")
        .join(pooled_impacts, "series_key", "left")
        .fillna({"pooled_impact": 0.0})
    )
