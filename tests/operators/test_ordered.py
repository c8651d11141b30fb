from datetime import timedelta
from math import ceil
from random import Random

import pytest

from tests.building import at, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tillflow.operators.ordered import BlockedWindow, Lag, RunningMax, RunningSum
from tillflow.operators.percentiles import exact_percentiles
from tillflow.operators.trailing import compute_rolling_sums


@pytest.mark.parametrize("session", ["spark", "strained"])
@pytest.mark.parametrize("cut", [BlockedWindow.balanced, BlockedWindow.numbered])
def test_window_functions_match_brute_force(request, session, cut):
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{position % 40}"]),
            position,
            rng.choice([None, *range(-5, 9)]),
        )
        for position in range(-50, 250)
    ]
    df = make_df(
        request.getfixturevalue(session), "key string, place bigint, value bigint", rows
    )

    annotated_df = cut(df, ["key"], ["place"]).annotate(
        df,
        total=RunningSum("value"),
        total_before=RunningSum("value", inclusive=False),
        peak_before=RunningMax("value", inclusive=False),
        previous=Lag("value"),
    )

    expected = []
    for key, position, value in rows:
        preceding_values = [
            row[2] for row in rows if row[0] == key and row[1] < position
        ]
        non_null_values = [x for x in preceding_values if x is not None]
        previous = preceding_values[-1] if preceding_values else None
        expected.append(
            (
                key,
                position,
                value,
                sum(non_null_values) + (value or 0),
                sum(non_null_values),
                max(non_null_values, default=None),
                previous,
            )
        )
    assert_same_rows(collect_sorted_rows(annotated_df), expected)


def test_rolling_sums_include_both_bounds_and_stay_exact_after_large_values_expire(
    spark,
):
    seconds_and_values = [
        (0, 1e18),
        (0, None),
        (60, 2.0),
        (60.000001, 4.0),
        (119, 8.0),
        (120, 16.0),
        (300, None),
    ]
    rows = [("u", at(seconds), value) for seconds, value in seconds_and_values] + [
        ("other", at(60), 1.0)
    ]
    df = make_df(spark, "user string, time timestamp, value double", rows)

    sums_df = compute_rolling_sums(
        df, ["user"], "time", timedelta(seconds=60), recent=df["value"]
    )

    assert collect_sorted_rows(sums_df) == [
        ("other", at(60), 1.0),
        ("u", at(0), 1e18),
        ("u", at(60), 1e18),
        ("u", at(60.000001), 6.0),
        ("u", at(119), 14.0),
        ("u", at(120), 30.0),
        ("u", at(300), 0.0),
    ]


def test_exact_percentiles_use_nearest_rank(strained):
    rng = Random(0)
    groups = {
        "one": [7.5],
        "ties": [1.0] * 50 + [2.0] * 50,
        "many": [rng.gauss(0, 9) for _ in range(333)],
    }
    df = make_df(
        strained,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )

    percentiles_df = exact_percentiles(
        df, ["key"], "value", {"p1": 1, "p50": 50, "p51": 51, "p100": 100}
    )

    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[ceil(percent * len(values) / 100) - 1]
                for percent in (1, 50, 51, 100)
            ),
        )
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(percentiles_df) == sorted(expected)
