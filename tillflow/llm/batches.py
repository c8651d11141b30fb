"""Apply vectorized functions to a text column in size-bounded Arrow slices."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.operators.rows import temp_column_name, with_computed

SPACE = ord(" ")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def add_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` without a shuffle, replacing any with the same name.

    ``compute`` takes one Arrow array per input and returns one sequence per new column. Each call receives
    whole rows totalling about ``slice_size`` bytes or list elements of the first input, so memory use scales
    with that size and the longest row.
    """
    set_default_batch_size(df.sparkSession)
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    @arrow_udf(schema)
    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for start, end in row_slices(columns[0], slice_size):
                results = compute(*(column[start:end] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    result_col = temp_column_name()
    computed = with_computed(
        df,
        result_col,
        compute_slices(struct(*(c.alias(f"_{i}") for i, c in enumerate(inputs)))),
    )
    return computed.withColumns(
        {field.name: col(result_col)[field.name] for field in fields}
    ).drop(result_col)


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes unless the user has configured a size.

    Several off-heap copies of each document batch are held in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def sanitize_utf8(column: str) -> Column:
    """Cast the column to string and replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return make_valid_utf8(col(column).cast("string"))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize_letters(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters and combining marks, and replace every other code point with a space."""
    counts = np.bincount(codes, minlength=1)
    lookup = np.full(len(counts), SPACE, np.uint32)
    for code in np.flatnonzero(counts):
        if unicodedata.category(chr(code))[0] in "LM":
            lookup[code] = ord(chr(code).lower()[0])
    return lookup.take(codes)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace. Return each word's row index, its vocabulary index, and the vocabulary."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    words = tokens.filter(is_word).dictionary_encode()
    return (
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        words.indices.to_numpy(),
        words.dictionary,
    )


def row_slices(values: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of about ``size`` bytes or list elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    return pairwise([*np.flatnonzero(np.diff(starts // size, prepend=-1)), len(values)])
