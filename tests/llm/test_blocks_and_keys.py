from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tillflow.llm import keys
from tillflow.llm.blocks import block_pairs


def test_group_members_are_paired_once_unless_both_are_settled(spark):
    members = [(node % 3, node, 1, node % 3 == 2 or node > 40) for node in range(90)]
    rows_by_cell = defaultdict(list)
    for row in block_pairs(
        make_df(spark, "group long, node long, weight int, settled boolean", members), 4
    ).collect():
        rows_by_cell[row.cell].append(row)
    pair_counts = Counter(
        frozenset((a.node, b.node))
        for rows in rows_by_cell.values()
        for a, b in combinations(rows, 2)
        if (a.is_left and b.is_right) or (a.is_right and b.is_left)
    )
    expected_pairs = [
        frozenset((a[1], b[1]))
        for a, b in combinations(members, 2)
        if a[0] == b[0] and not (a[3] and b[3])
    ]
    assert pair_counts == Counter(expected_pairs)


def test_exclude_keys_is_exact_when_prefilter_is_saturated(spark, monkeypatch):
    df = spark.range(2000)
    excluded_keys_df = spark.range(0, 2000, 10)
    assert (
        keys.sieve(df, col("id"), excluded_keys_df, "flag").filter("flag").count()
        == 200
    )
    monkeypatch.setattr("tillflow.operators.sieve._SLOTS", 1)
    assert (
        keys.sieve(df, col("id"), excluded_keys_df, "flag").filter("flag").count()
        > 1500
    )
    assert collect_sorted_rows(keys.exclude_keys(df, col("id"), excluded_keys_df)) == [
        (n,) for n in range(2000) if n % 10
    ]
