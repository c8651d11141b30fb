"""Helpers for building small test corpora. All texts are synthetic."""

import random
import tracemalloc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def words(count: int, seed: int | str) -> list[str]:
    """Generate random words. In practice, outputs for different seeds share no word n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=6)) for _ in range(count)]


def make_text(num_words: int, seed: int | str) -> str:
    return " ".join(words(num_words, seed))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame from ``texts`` with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a dummy column for each of ``names``, plus a map column with a dotted name as an edge case."""
    map_col = create_map(lit("k"), lit(1))
    return df.withColumns(
        {name: lit("clutter") for name in names} | {"odd.name": map_col}
    )


def collect_column(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect the values of ``column``, ordered by ``sort_key``."""
    return [
        value
        for _, value in sorted(
            df.select(sort_key, column).collect(), key=lambda row: row[0]
        )
    ]


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
