"""Prefilter candidate neighbors with random hyperplane sketches (SimHash), so sorts need not shuffle full vectors.

A random hyperplane separates two vectors with probability angle / pi. The Hamming distance between two sketches
is therefore binomial, and a large distance indicates that the pair is below the similarity threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SKETCH_COLUMNS = [f"signs_{i}" for i in range(4)]

_WORD_BITS = 64
_SKETCH_BITS = _WORD_BITS * len(SKETCH_COLUMNS)

_MIN_CHUNKS_PER_PASS = 8
_MAX_CHUNK_ROWS = 1 << 19
# Sorting within a task is cheap, so many narrow windows give better recall than a few wide ones at the same cost.
_RESORT_WINDOW = 32
_RESORT_BITS = 24
# Fraction of a chunk's pairs at the similarity threshold that its re-sorts miss and leave to other passes.
_RESORT_MISS_RATE = 0.1


def compute_sign_hashes(
    matrix: np.ndarray, seeds: Iterable[Sequence[int]]
) -> np.ndarray:
    """Pack the signs of 64 random hyperplane projections into one integer per row and seed."""
    plane_sets = (
        np.random.default_rng(seed).standard_normal((matrix.shape[1], _WORD_BITS))
        for seed in seeds
    )
    return np.hstack(
        [np.packbits(matrix @ planes > 0, axis=1).view(">i8") for planes in plane_sets]
    )


def sign_agreement_probability(cosine: float) -> float:
    """Return the probability that two vectors lie on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def hamming_distance_pmf(cosine: float) -> np.ndarray:
    """Return the probability mass function of the Hamming distance between two vectors' sketches."""
    p_agree = sign_agreement_probability(cosine)
    bits = _SKETCH_BITS
    return np.array(
        [
            math.comb(bits, n) * (1 - p_agree) ** n * p_agree ** (bits - n)
            for n in range(bits + 1)
        ]
    )


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the smallest distance that a pair at cosine ``threshold`` exceeds with probability <= ``miss_rate``."""
    return int((hamming_distance_pmf(threshold)[:0:-1].cumsum() > miss_rate).sum())


def window_collision_probability(
    agreement: float | np.ndarray, n_rows: int, window: float
) -> float | np.ndarray:
    """Estimate the probability that a random-sign sort puts a pair within ``window``, among ``n_rows`` unrelated rows."""
    return agreement ** math.log2(max(n_rows / window, 1))


@dataclass(frozen=True)
class SketchFilter:
    """Sorted-neighborhood search over sketches to find candidate matches.

    A task loads a chunk of ``stretch_rows`` consecutive rows and compares each with the next ``window`` rows. It
    then re-sorts the chunk ``resorts`` times by randomly sampled sketch bits, comparing neighbors each time. One
    shuffle thus achieves nearly the recall of a window as wide as the chunk.
    """

    window: int
    most_differing: int
    stretch_rows: int
    resorts: int

    @classmethod
    def for_table(
        cls, n_rows: int, threshold: float, window: int, miss_rate: float
    ) -> SketchFilter:
        """Build a filter for ``n_rows`` vectors that rejects matching neighbors with probability <= ``miss_rate``."""
        chunk_rows = max(min(n_rows // _MIN_CHUNKS_PER_PASS, _MAX_CHUNK_ROWS), window)
        p_collision = window_collision_probability(
            sign_agreement_probability(threshold),
            chunk_rows,
            min(window, _RESORT_WINDOW),
        )
        n_resorts = (
            0
            if p_collision == 1
            else math.ceil(math.log(_RESORT_MISS_RATE, 1 - p_collision))
        )
        return cls(
            window, max_hamming_distance(threshold, miss_rate), chunk_rows, n_resorts
        )

    @property
    def narrow_window(self) -> int:
        """The window size used for re-sorts."""
        return min(self.window, _RESORT_WINDOW)

    def resort_chances(self) -> np.ndarray:
        """Return the probability that any re-sort compares two rows of a chunk, indexed by their Hamming distance."""
        agreements = np.linspace(1, 0, _SKETCH_BITS + 1)
        return (
            1
            - (
                1
                - window_collision_probability(
                    agreements, self.stretch_rows, self.narrow_window
                )
            )
            ** self.resorts
        )

    def suspects(
        self, df: DataFrame, sort_cols: Sequence[str], ranges: int
    ) -> DataFrame:
        """Return ``sort_cols`` and a ``lane`` for rows that matched a similar sketch from another ``cluster``.

        When sorted by ``lane`` and then ``sort_cols``, matched rows are at most ``window`` positions apart. Lane 0
        holds matches found in the original sort order. A row is emitted again for each re-sort that finds it a new match.

        ``df`` must also contain ``SKETCH_COLUMNS``. ``sort_cols`` must form a unique key, so Spark can split even
        heavily duplicated vectors into ``ranges`` partitions. A task cannot compare across partition boundaries, so
        it returns the first and last window of its partition unfiltered.
        """

        def to_output_batches(
            candidates: pa.Table, lanes: np.ndarray | int
        ) -> list[pa.RecordBatch]:
            return (
                candidates.select(sort_cols)
                .append_column("lane", pa.array(np.full(len(candidates), lanes)))
                .to_batches()
            )

        def filter_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            overlap = []
            overlap_mask = np.zeros(0, bool)
            row_offset = 0
            next_lane = (TaskContext.get().partitionId() << 40) + 1
            for new_rows in _rebatch(batches, self.stretch_rows):
                chunk = pa.concat_tables([*overlap, new_rows]).combine_chunks()
                matches_by_sort = self._first_meetings(chunk)
                is_candidate = np.arange(len(chunk)) < self.window - row_offset
                is_candidate[: len(overlap_mask)] |= overlap_mask
                is_candidate[next(matches_by_sort)] = True
                n_done = max(len(chunk) - self.window, 0)
                yield from to_output_batches(
                    chunk.take(np.flatnonzero(is_candidate[:n_done])), 0
                )
                for indices in filter(len, matches_by_sort):
                    yield from to_output_batches(
                        chunk.take(indices), next_lane + np.arange(len(indices))
                    )
                    next_lane += len(indices)
                overlap = [chunk[n_done:]]
                overlap_mask = is_candidate[n_done:]
                row_offset = row_offset + n_done
            for last_window in overlap:
                yield from to_output_batches(last_window, 0)

        partitioned = df.select(
            *sort_cols, *SKETCH_COLUMNS, "cluster"
        ).repartitionByRange(ranges, *sort_cols)
        schema = StructType([*df.select(*sort_cols).schema]).add("lane", "long")
        return partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
            filter_partition, schema
        )

    def _first_meetings(self, chunk: pa.Table) -> Iterator[np.ndarray]:
        """For the initial order and then each re-sort, yield the indices of rows with a new match, in that sort order."""
        words = np.array([chunk[name].to_numpy() for name in SKETCH_COLUMNS]).view(
            np.uint64
        )
        clusters = chunk["cluster"].to_numpy()
        rng = np.random.default_rng(words.sum())
        order = np.arange(len(chunk))
        window = self.window
        previous_sorts = []
        for sort_index in range(self.resorts + 1):
            if sort_index:
                order = np.argsort(_sample_sign_bits(words, rng), kind="stable")
                window = min(window, _RESORT_WINDOW)
            has_new_match = np.zeros(len(order), bool)
            for pairs in _find_close_pairs(
                words.take(order, axis=1),
                clusters.take(order),
                window,
                self.most_differing,
            ):
                for ranks, previous_window in previous_sorts:
                    pairs = pairs[
                        :, np.ptp(ranks[order[pairs]], axis=0) > previous_window
                    ]
                has_new_match[pairs] = True
            yield order[has_new_match]
            ranks = np.empty(len(order), np.int32)
            ranks[order] = np.arange(len(order))
            previous_sorts.append((ranks, window))


def _rebatch(batches: Iterator[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of exactly ``chunk_rows`` rows, followed by any remainder."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        remainder_start = len(table) - len(table) % chunk_rows
        yield from (
            table[start : start + chunk_rows]
            for start in range(0, remainder_start, chunk_rows)
        )
        pending = table[remainder_start:].to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _sample_sign_bits(words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample the same random bit positions from every sketch and pack them into integer sort keys."""
    sort_keys = np.zeros(words.shape[1], np.uint64)
    for bit in rng.choice(_SKETCH_BITS, _RESORT_BITS, replace=False).tolist():
        sort_keys <<= 1
        sort_keys |= words[bit // _WORD_BITS] >> bit % _WORD_BITS & 1
    return sort_keys


def _find_close_pairs(
    words: np.ndarray, clusters: np.ndarray, window: int, max_distance: int
) -> Iterator[np.ndarray]:
    """For each offset up to ``window``, yield any cross-cluster pairs within ``max_distance`` as a (2, n) index array."""
    for offset in range(1, min(window + 1, len(clusters))):
        distances = np.zeros(len(clusters) - offset, np.uint16)
        for word in words:
            distances += np.bitwise_count(word[:-offset] ^ word[offset:])
        left = np.flatnonzero(distances <= max_distance)
        if len(left := left[clusters[left] != clusters[left + offset]]):
            yield np.array([left, left + offset])
