"""Test budget allocations against brute-force search."""

import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from panelcast.operators import whatif
from panelcast.operators.ordered import LONG_GROUP_ROWS_SETTING
from panelcast.plans import budgets
from tests import brute_force as slow
from tests import made_up
from tests.compare import assert_same_rows, to_tuples


def _brute_force_max_impact(lines: list[tuple], budget: float) -> float:
    """Return the maximum impact over the feasible region's vertices, where at most one line is not at a bound."""
    best = -math.inf
    for spends in itertools.product(
        *[{minimum, cap} - {math.inf} for _, minimum, cap in lines]
    ):
        if (remaining := budget - sum(spends)) >= 0:
            extra = max(
                [0]
                + [
                    weight * min(remaining, cap - spend)
                    for (weight, _, cap), spend in zip(lines, spends)
                ]
            )
            best = max(
                best, extra + sum(line[0] * spend for line, spend in zip(lines, spends))
            )
    return best


def _load_feasible_scenarios(
    data_dir: str,
) -> dict[int, tuple[float, dict[int, tuple]]]:
    """Return each feasible scenario's budget and the weight, minimum and cap of its lines."""
    lines = defaultdict(dict)
    for row in slow.run_equivalent_sql(data_dir, "spending_lines"):
        cap = math.inf if row["cap"] is None else row["cap"]
        lines[row["scenario_id"]][row["line_id"]] = row["weight"], row["minimum"], cap
    feasible = [
        row
        for row in slow.run_equivalent_sql(data_dir, "scenario_states")
        if row["status"] == "optimal"
    ]
    return {
        row["scenario_id"]: (row["budget"], lines[row["scenario_id"]])
        for row in feasible
    }


def test_allocation_and_relaxations_match_brute_force_optimum(spark, awkward_dir):
    expected = []
    for scenario_id, (budget, lines_by_id) in _load_feasible_scenarios(
        awkward_dir
    ).items():
        if 0 < len(lines := list(lines_by_id.values())) < 10:
            no_mandates = [
                (weight, min(minimum, 0), cap) for weight, minimum, cap in lines
            ]
            variants = (
                lines,
                no_mandates,
                [(weight, minimum, math.inf) for weight, minimum, _ in lines],
            )
            marginal = (
                _brute_force_max_impact(lines, budget + 0.125)
                - _brute_force_max_impact(lines, budget)
            ) / 0.125
            expected.append(
                (
                    scenario_id,
                    *(_brute_force_max_impact(variant, budget) for variant in variants),
                    marginal,
                )
            )
    assert len(expected) > 30
    assert_same_rows(
        budgets.mandate_and_cap_cost(spark, awkward_dir).filter("scenario_id > 1"),
        expected,
    )
    totals_df = (
        budgets.allocate_budgets(spark, awkward_dir)
        .groupBy("scenario_id")
        .sum("reduction")
        .dropna()
    )
    assert_same_rows(totals_df.filter("scenario_id > 1"), [row[:2] for row in expected])


def test_standard_sectors_and_dashboard_defaults(spark):
    allocation_df = whatif.allocate_sectors(
        spark.sql("SELECT 100 AS budget"), whatif.STANDARD_SECTORS
    )
    assert_same_rows(allocation_df, [(100, "optimal", 95.0, 0.0, 5.0, 0.0, 88.0)])
    requests = [
        made_up.make_request(),
        made_up.make_request(budget=90, min_renewables=60),
        made_up.make_request(budget=79),
    ]
    solutions_df = whatif.solve_requests(
        made_up.make_dataframe(spark, "whatif_requests", requests)
    )
    assert_same_rows(
        solutions_df.select("status", "renewables", "buildings", "impact_text"),
        [
            ("optimal", 135.0, 30.0, "147.00 tons"),
            ("optimal", 60.0, 30.0, "79.50 tons"),
            ("infeasible", None, None, None),
        ],
    )


def test_fixed_sectors_with_binding_caps(spark):
    lines = [(0.3, 5, math.inf), (0.9, 0, 20), (-0.2, 3, 9), (0.9, 2, 12), (0.5, 0, 15)]
    sectors = [
        whatif.Sector(f"s{i}", *(line if line[2] < math.inf else line[:2]))
        for i, line in enumerate(lines)
    ]
    allocations_df = whatif.allocate_sectors(spark.range(80).toDF("budget"), sectors)
    expected = [
        (budget, _brute_force_max_impact(lines, budget) if budget >= 10 else None)
        for budget in range(80)
    ]
    assert_same_rows(allocations_df.select("budget", "impact"), expected)


@pytest.fixture(scope="module")
def knapsacks_dir(spark, tmp_path_factory) -> str:
    """Write knapsack scenarios, including large ones, where greedy selection by weight is suboptimal."""
    rng = random.Random(5)
    problems = [
        (100, [(1.2, 1), (1.0, 100)]),
        (100, [(1.1, 51), (1.0, 50), (1.0, 50)]),
        (
            1000,
            [(1.0, 600)] * 700
            + [(rng.uniform(0.5, 0.9), rng.randint(1, 8) / 4) for _ in range(2000)],
        ),
        (1000, [(2.0, 0.25)] * 600 + [(1.5, 900), (0.1, 5)]),
        (
            500,
            [
                (1 + cost / 5000, cost)
                for cost in (rng.randint(130, 270) for _ in range(1500))
            ],
        ),
    ]
    for _ in range(150):
        costs = [
            rng.choice([rng.randint(1, 4) / 4, rng.randint(10, 90)])
            for _ in range(rng.randint(1, 25))
        ]
        problems.append(
            (rng.randint(20, 150), [(rng.uniform(0.8, 1.2), cost) for cost in costs])
        )
    return made_up.append_input_files(
        tmp_path_factory.mktemp("knapsacks"),
        budget_scenarios=[
            {"scenario_id": i, "budget": budget}
            for i, (budget, _) in enumerate(problems)
        ],
        scenario_sectors=[
            made_up.make_sector_line(i, w, 0, cost)
            for i, (_, items) in enumerate(problems)
            for w, cost in items
        ],
    )


@pytest.mark.parametrize(
    ("folder", "chunked"),
    [
        ("awkward_dir", False),
        ("small_dir", False),
        ("knapsacks_dir", False),
        ("knapsacks_dir", True),
    ],
)
def test_project_selection_reaches_95_percent_of_optimal_gain(
    spark, request, folder, chunked
):
    if chunked:
        request.getfixturevalue("tiny_chunks")
    data_dir = request.getfixturevalue(folder)
    rows = budgets.whole_project_selection(spark, data_dir).collect()
    result = {row.line_id: row for row in rows}
    scenarios = _load_feasible_scenarios(data_dir).values()
    assert len(rows) == len(result) == sum(len(lines) for _, lines in scenarios)

    for budget, lines in scenarios:
        best_gain_by_capacity = np.zeros(
            int(4 * (budget - sum(minimum for _, minimum, _ in lines.values()))) + 1
        )
        gain = 0
        for line_id, (weight, minimum, cap) in lines.items():
            row, is_project = result[line_id], weight > 0 and minimum < cap < math.inf
            assert row.spend == (cap if row.chosen else minimum) and (
                is_project or row.chosen is False
            )
            gain += weight * (row.spend - minimum)
            if is_project:
                cost = int(4 * (cap - minimum))
                gain_with_project = best_gain_by_capacity[:-cost] + weight * (
                    cap - minimum
                )
                best_gain_by_capacity[cost:] = np.maximum(
                    best_gain_by_capacity[cost:], gain_with_project
                )
        assert sum(result[line_id].spend for line_id in lines) <= budget
        assert gain >= 0.95 * best_gain_by_capacity[-1]


# Scenarios sensitive to floating-point rounding: (budget, lines, expected spends under exact summation).
PRECISION_EDGE_CASES = {
    1: (100.0, [(1.0, 0.1, 0.1)] * 1000, [0.1] * 1000),
    2: (3.3, [(1.0, 1.1, None), (0.5, 2.2, None)], [1.1, 2.2]),
    3: (0.8, [(3.0, 0, 0.1), (2.0, 0, 0.7), (1.0, 0, 5.0)], [0.1, 0.7, 0.0]),
    4: (
        160.0,
        [(2.0, 0, 0.1), (2.0, 0, 0.7)] * 200 + [(1.0, 0, 9.0)],
        [0.1, 0.7] * 200 + [0.0],
    ),
    5: (3e302, [(1.0, 1e300, 1e300)] * 300, [1e300] * 300),
    6: (4.0, [(0.0, 1e300, None), (0.0, 5.0, None), (0.0, -1e300, None)], None),
    7: (2e-300, [(1.0, 1e-300, None)] * 3, None),
    8: (0.8, [(2.0, 0, 0.7), (1.0, 0, 1e300), (0.5, 0, 1.0)], [0.7, 0.1, 0.0]),
}


@pytest.mark.parametrize(
    ("long_group_rows", "partitions", "n_unrelated"),
    [(100_000, 8, 0), (3, 8, 0), (3, 13, 1500)],
)
def test_sums_are_exact_regardless_of_partitioning(
    spark, settings, tmp_path, long_group_rows, partitions, n_unrelated
):
    settings(
        {
            LONG_GROUP_ROWS_SETTING: str(long_group_rows),
            "spark.sql.shuffle.partitions": str(partitions),
        }
    )
    lines = {
        key: [made_up.make_sector_line(key, *line) for line in case_lines]
        for key, (_, case_lines, _) in PRECISION_EDGE_CASES.items()
    }
    unrelated = [
        made_up.make_sector_line(100 + i, 1.0, i / 7) for i in range(n_unrelated)
    ]
    scenarios = [
        {"scenario_id": key, "series_key": str(key), "budget": case[0]}
        for key, case in PRECISION_EDGE_CASES.items()
    ]
    data_dir = made_up.append_input_files(
        tmp_path,
        budget_scenarios=scenarios,
        scenario_sectors=sum(lines.values(), unrelated),
    )
    feasible = {
        key: spends for key, (*_, spends) in PRECISION_EDGE_CASES.items() if spends
    }

    statuses = dict(
        to_tuples(
            budgets.scenario_impact(spark, data_dir).select("scenario_id", "status")
        )
    )
    assert statuses == {
        key: "optimal" if key in feasible else "mandates_exceed_budget"
        for key in PRECISION_EDGE_CASES
    }
    spend_by_line = dict(
        to_tuples(
            budgets.allocate_budgets(spark, data_dir)
            .select("line_id", "spend")
            .dropna()
        )
    )
    assert spend_by_line == {
        line["line_id"]: spend
        for key in feasible
        for line, spend in zip(lines[key], feasible[key])
    }

    boundaries = {
        key: [0, *itertools.accumulate(Decimal(str(x)) for x in spends if x)]
        for key, spends in feasible.items()
    }
    expected = [
        (key, float(start), float(end))
        for key in boundaries
        for start, end in itertools.pairwise(boundaries[key])
    ]
    segments_df = budgets.allocation_segments(spark, data_dir).select(
        "scenario_id", "start_at", "end_at"
    )
    assert sorted(to_tuples(segments_df)) == expected

    marginal = dict(
        to_tuples(
            budgets.mandate_and_cap_cost(spark, data_dir).select(
                "scenario_id", "marginal_weight"
            )
        )
    )
    assert marginal == {1: 0, 2: 1, 3: 1, 4: 1, 5: 0, 8: 1}
    sweep_df = budgets.scenario_budget_sweep(spark, data_dir).filter(
        "scenario_id = 1 AND status = 'optimal'"
    )
    assert min(row.trial_budget for row in sweep_df.collect()) == 100
    assert {
        int(row.series_key)
        for row in budgets.pooled_budget_gain(spark, data_dir).collect()
    } == set(feasible)
    chosen_counts_df = (
        budgets.whole_project_selection(spark, data_dir)
        .groupBy("scenario_id")
        .agg(count_if("chosen"))
    )
    assert dict(to_tuples(chosen_counts_df)) == {1: 0, 2: 0, 3: 2, 4: 400, 5: 0, 8: 1}
