"""Word shingling, min-max hash signatures and exact Jaccard comparison, computed one batch of rows at a time."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    split_words,
)
from tillflow.llm.blocks import build_spanning_links


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and locality-sensitive hashing (LSH) scheme for near-duplicate detection.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle set holds the text's distinct
    n-grams of ``shingle_words`` words as 64-bit hashes; a shorter text forms a single shingle. Two sets are
    linked if their Jaccard similarity is at least ``percent`` / 100.

    Each permutation yields two signature values, its minimum and its maximum (Ji et al., ICDM 2013), so the
    ``bands`` of ``band_size`` values need half the hashing of standard MinHash. With the defaults, the false
    negative rate (no shared band) is 1 in 50,000 at the threshold and 1 in 8 million at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or self.bands % 2
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, bands even, and percent from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle sets of ``texts`` as one flat array, along with their offsets."""
        row_indices, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
        word_hashes = pd.util.hash_array(
            vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )[word_ids]
        # Zero-pad each text so that a short text still produces one full shingle.
        padded = np.zeros(
            len(word_hashes) + (len(texts) + 1) * self.shingle_words, np.uint64
        )
        padded[np.arange(len(word_hashes)) + row_indices * self.shingle_words] = (
            word_hashes
        )
        hashes = np.zeros(len(padded) - self.shingle_words, np.uint64)
        for offset in range(self.shingle_words):
            hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])

        lengths = np.bincount(row_indices, minlength=len(texts))
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = lengths_to_offsets(lengths + self.shingle_words)
        shingle_sets = [
            _sorted_unique(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]
        return np.concatenate(shingle_sets), lengths_to_offsets(
            [len(shingles) for shingles in shingle_sets]
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature row, minima followed by maxima, for each of the non-empty sets at ``starts``."""
        n_permutations = self.bands * self.band_size // 2
        factors, shifts = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, n_permutations), dtype=np.uint32
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        signature_matrix = np.empty((2 * n_permutations, len(starts)), np.uint32)
        for i in range(n_permutations):
            np.multiply(values, factors[i] | 1, out=permuted)
            permuted += shifts[i]
            np.minimum.reduceat(permuted, starts, out=signature_matrix[i])
            np.maximum.reduceat(
                permuted, starts, out=signature_matrix[n_permutations + i]
            )
        return signature_matrix.T

    def sketch(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's shingle set size, the two halves of the set's fingerprint, and one LSH bucket per band."""
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        prefix_sums = [
            np.append(np.uint64(0), np.cumsum(terms))[offsets]
            for terms in (shingles, splitmix64(shingles))
        ]
        banded = self.signatures(shingles, offsets[:-1][sizes > 0]).reshape(
            -1, self.bands, self.band_size
        )
        buckets = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for i in range(self.band_size):
            buckets = splitmix64(buckets + banded[:, :, i])
        low, high = (np.diff(prefix_sum).view(np.int64) for prefix_sum in prefix_sums)
        return (
            sizes,
            low,
            high,
            to_list_array(
                buckets.ravel().view(np.int64),
                lengths_to_offsets((sizes > 0) * self.bands),
            ),
        )

    def link_cell(self, cell: pa.Table) -> pa.Table:
        """Compare a cell's left and right shingle sets, and return links spanning each connected component.

        The inverted index stores each set's symmetric difference from the shingles found in most of the cell's
        sets. This preserves pairwise distances and makes them cheap to compute for near-duplicates.
        """
        shingle_sets = cell["shingles"].combine_chunks()
        sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
        _, shingle_ids, counts = np.unique(
            shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        majority = np.flatnonzero(2 * counts > len(sizes))
        diffs = [
            np.setxor1d(ids, majority, assume_unique=True)
            for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
        ]

        right = np.flatnonzero(cell["is_right"].to_numpy())
        right_diff_sizes = np.array([len(diffs[row]) for row in right], np.int64)
        index_keys = np.concatenate(
            [np.empty(0, np.int64), *(diffs[row] for row in right)]
        )
        postings = np.repeat(np.arange(len(right)), right_diff_sizes)[
            np.argsort(index_keys)
        ]
        inverted_index = to_list_array(
            postings, lengths_to_offsets(np.bincount(index_keys, minlength=len(counts)))
        )

        def find_matches(row: int) -> np.ndarray:
            overlap = np.bincount(
                inverted_index.take(diffs[row]).flatten().to_numpy(),
                minlength=len(right),
            )
            distance = len(diffs[row]) + right_diff_sizes - 2 * overlap
            total = sizes[row] + sizes[right]
            return right[100 * (total - distance) >= self.percent * (total + distance)]

        left = np.flatnonzero(cell["is_left"].to_numpy())
        return build_spanning_links(
            cell["node"].to_numpy(), ((row, find_matches(row)) for row in left)
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
