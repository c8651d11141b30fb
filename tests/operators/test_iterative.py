from random import Random
from statistics import mean, stdev

import pytest
from pyspark.sql.functions import col, collect_list

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillflow.operators.clipping import compute_sigma_clipped_stats
from tillflow.operators.components import connected_components


def collect_component_members(components_df):
    members_df = components_df.groupBy("component").agg(
        collect_list("node").alias("nodes")
    )
    return sorted(sorted(row.nodes) for row in members_df.collect())


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_finds_connected_components_of_long_chain_star_and_cycle(request, session):
    chain = Random(0).sample(range(120), 120)
    star = [(1000, leaf) for leaf in range(1001, 1060)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges = [*zip(chain, chain[1:]), *star, *cycle, (5000, 5000)]

    components_df = connected_components(
        make_df(request.getfixturevalue(session), "a bigint, b bigint", edges)
    )

    assert collect_component_members(components_df) == [
        [-3, -2, -1],
        list(range(120)),
        list(range(1000, 1060)),
    ]


def reference_clip_outliers(values):
    retained, iterations = values, 0
    while len(retained) > 1:
        mean_value, max_deviation = mean(retained), 3 * stdev(retained)
        inliers = [
            value for value in retained if abs(value - mean_value) <= max_deviation
        ]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(values),
        len(values) - len(retained),
        iterations,
        mean(retained),
        stdev(retained) if len(retained) > 1 else None,
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_sigma_clipping_matches_brute_force(request, session):
    rng = Random(0)
    groups = {
        "single": [5.0],
        "equal": [0.1] * 200,
        "equal but one": [0.1] * 20 + [9.0],
        "large and close": [1e9 + offset for offset in range(30)],
        # Enough outliers are removed that clipping continues past the blocks a task reads at row level.
        "long tails": [rng.random() for _ in range(300)]
        + [
            sign * 30.0**power + n
            for sign in (1, -1)
            for power in range(2, 9)
            for n in range(14)
        ],
    }
    rows = [(key, value) for key in groups for value in groups[key]]
    df = make_df(request.getfixturevalue(session), "name string, amount double", rows)

    stats_df = compute_sigma_clipped_stats(df, "name", "amount", deviations=3)

    assert_same_rows(
        collect_sorted_rows(stats_df),
        [(key, *reference_clip_outliers(values)) for key, values in groups.items()],
    )
    assert collect_sorted_rows(
        stats_df.filter(col("name").startswith("equal")), "stddev"
    ) == [(0.0,), (0.0,)]
