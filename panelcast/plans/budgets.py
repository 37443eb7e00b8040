"""Jobs that allocate each stored scenario's budget across its spending lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import allocation, projects, whatif
from panelcast.plans.inputs import read_budgets, read_spending_lines
from panelcast.session import cached, resolve_output_folder
from panelcast.sources.store import save

log = logging.getLogger(__name__)

TRIAL_BUDGETS = range(50, 501, 50)


def allocate_budgets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate each scenario's budget to maximise CO2 reduction, subject to its mandates and caps.

    Writes the allocation and per-scenario totals. Infeasible scenarios are flagged and logged without failing the job.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    budgets = read_budgets(spark, data_dir)
    with cached(
        allocation.fund_lines(read_spending_lines(spark, data_dir), budgets)
    ) as funded_lines:
        allocations = save(
            allocation.build_allocation_table(funded_lines), f"{out_dir}/allocation"
        )
        totals = save(
            allocation.summarise_scenarios(funded_lines, budgets),
            f"{out_dir}/scenario_totals",
        )
    if n_infeasible := totals.filter("status != 'optimal'").count():
        log.warning(
            "%d scenarios are infeasible; %s/scenario_totals says why.",
            n_infeasible,
            out_dir,
        )
    return allocations


def scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's feasibility status, optimal total reduction and budget usage."""
    budgets = read_budgets(spark, data_dir)
    funded_lines = allocation.fund_lines(read_spending_lines(spark, data_dir), budgets)
    return allocation.summarise_scenarios(funded_lines, budgets).drop(
        "series_key", "budget"
    )


def allocation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's funded lines as contiguous segments in display order, for the stacked bar chart."""
    return allocation.build_spend_segments(
        read_spending_lines(spark, data_dir), read_budgets(spark, data_dir)
    )


def scenario_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-solve every scenario at budgets from 50 to 500, to show how sensitive the result is to the budget."""
    return allocation.sweep_budgets(
        read_spending_lines(spark, data_dir),
        read_budgets(spark, data_dir),
        TRIAL_BUDGETS,
    )


def impact_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scenario's efficient frontier of reduction against budget, which gives the cost of any target."""
    return allocation.compute_efficient_frontier(read_spending_lines(spark, data_dir))


def mandate_and_cap_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction each scenario loses to mandates and caps, and the marginal return on extra budget."""
    return allocation.compute_constraint_costs(
        read_spending_lines(spark, data_dir), read_budgets(spark, data_dir)
    )


def pooled_budget_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's optimal reduction when its scenario budgets are pooled and when solved separately."""
    return allocation.compute_pooling_gain(
        read_spending_lines(spark, data_dir), read_budgets(spark, data_dir)
    )


def whole_project_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate budgets with all-or-nothing funding of each capped line above its mandate."""
    return projects.select_projects(
        read_spending_lines(spark, data_dir), read_budgets(spark, data_dir)
    )


def standard_policy_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each scenario's budget under the standard four-sector policy, as a baseline for its own lines."""
    return whatif.allocate_sectors(
        read_budgets(spark, data_dir), whatif.STANDARD_SECTORS
    )
