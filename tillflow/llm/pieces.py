"""SentencePiece BPE tokenization with seeded BPE-dropout, and decoding back to text.

Candidate merges of adjacent symbols are queued by piece rank, with ties going to the leftmost position. A keyed
hash decides whether each dequeued merge is dropped (BPE-dropout; Provilkov, Emelianenko and Voita, ACL 2020).
The hash depends only on the seed, document, position and merge, so token ids are deterministic across
partitionings and task retries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tillflow.llm.batches import (
    add_columns,
    code_points,
    to_list_array,
    lengths_to_offsets,
    splitmix64,
    sanitize_utf8,
)

_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN, _ABSORBED = -1, -2
# A merge queue entry packs the piece's rank into the high bits and its left symbol's position into the low 32.
_POSITION_MASK = (1 << 32) - 1
_NO_MERGE = 1 << 62
# Runs up to this length are merged together in vectorized steps; longer runs are faster with their own heap.
_SHORT_RUN = 64
# Merging uses about 80 bytes per character, so text is processed in chunks of roughly this size.
_STRETCH_CHARS = 1 << 19


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece BPE model with byte fallback, stored as arrays that can be serialized to executors.

    ``pairs`` indexes the adjacent symbol pairs that occur within any piece. ``merged`` and ``priorities`` give
    the piece each pair merges into, if any, and its priority. Both end with a sentinel entry for unlisted pairs.
    """

    surfaces: pa.Array
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    priorities: np.ndarray
    prefix: str

    @classmethod
    def load(cls, model_file: str) -> PieceVocabulary:
        """Load a SentencePiece model. The file only needs to exist on the driver."""
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so not every text could be decoded again"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        ids = {
            model.id_to_piece(n).replace(_WORD_BOUNDARY_MARKER, " "): n
            for n in regular_ids
        }
        surfaces = {n: piece.encode() for piece, n in ids.items()} | {
            n: bytes([b]) for b, n in enumerate(byte_ids)
        }
        surfaces[model.unk_id()] = "�".encode()

        characters = {ord(piece): n for piece, n in ids.items() if len(piece) == 1}
        character_ids = np.full(max(characters) + 2, _UNKNOWN, np.int32)
        character_ids[list(characters)] = list(characters.values())
        splits = {pair: _UNKNOWN for piece in ids for pair in pairwise(piece)}
        splits |= {
            (piece[:i], piece[i:]): n
            for piece, n in ids.items()
            for i in range(1, len(piece))
        }
        pairs = {
            _pair_key(ids[a], ids[b]): n
            for (a, b), n in splits.items()
            if a in ids and b in ids
        }
        merged = np.array([*pairs.values(), _UNKNOWN])
        _, ranks = np.unique(
            [-model.get_score(n) for n in range(len(model))], return_inverse=True
        )
        return cls(
            pa.array([surfaces.get(n, b"") for n in range(len(model))]),
            character_ids,
            np.array(byte_ids, np.int32),
            pd.Index(list(pairs)),
            merged,
            np.where(merged == _UNKNOWN, _NO_MERGE, ranks[merged] << 32),
            (
                " "
                if model.encode("a", out_type=str)[0].startswith(_WORD_BOUNDARY_MARKER)
                else ""
            ),
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token ids, using its 64-bit key to seed the dropout hash."""
        strings = [self.prefix + text if text else "" for text in texts.to_pylist()]
        joined = "".join(strings)
        offsets = lengths_to_offsets([len(text) for text in strings])
        chunks = [np.empty(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        for start, end in self._stretches(joined):
            bounds = offsets.clip(start, end) - start
            salts = np.repeat(keys - offsets[:-1], np.diff(bounds)) + np.arange(
                start, end
            )
            ids, id_bounds = self._encode_stretch(
                joined[start:end], bounds, salts, dropout
            )
            chunks.append(ids)
            counts += np.diff(id_bounds)
        id_lists = to_list_array(np.concatenate(chunks), lengths_to_offsets(counts))
        return pa.ListArray.from_arrays(
            id_lists.offsets, id_lists.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> list[str | None]:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        surfaces = self.surfaces.take(pc.if_else(in_range, flat_ids, None)).fill_null(
            "�".encode()
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        rows = zip(
            pc.binary_join(to_list_array(surfaces, offsets), b"").to_pylist(),
            ids.is_valid().to_pylist(),
        )
        return [
            raw.decode(errors="replace").removeprefix(self.prefix) if valid else None
            for raw, valid in rows
        ]

    def _symbols(self, text: str) -> np.ndarray:
        return self.character_ids.take(code_points(text), mode="clip").astype(np.int64)

    def _stretches(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield chunk bounds that no piece can span, so chunking does not change the token ids."""
        start = 0
        while start < len(text):
            end = min(start + _STRETCH_CHARS, len(text))
            while (
                end < len(text)
                and _pair_key(*self._symbols(text[end - 1 : end + 1])) in self.pairs
            ):
                end += 1
            yield start, end
            start = end

    def _encode_stretch(
        self, text: str, bounds: np.ndarray, salts: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts delimited by ``bounds``, and their token offsets."""
        symbols = self._symbols(text)
        _BpeMergeState(
            self, symbols, salts.view(np.uint64), int(dropout * 2**53)
        ).work_off(bounds)

        encoded = np.frombuffer(text.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded))
        remaining = np.flatnonzero(symbols != _ABSORBED)
        is_unknown = symbols[remaining] == _UNKNOWN
        token_counts = np.where(
            is_unknown, byte_offsets[remaining + 1] - byte_offsets[remaining], 1
        )
        ids = np.repeat(symbols[remaining].astype(np.int32), token_counts)
        ids[ids == _UNKNOWN] = self.byte_ids[
            encoded[np.repeat(symbols == _UNKNOWN, np.diff(byte_offsets))]
        ]
        return ids, lengths_to_offsets(token_counts)[np.searchsorted(remaining, bounds)]


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, and ``round_trip``, whether they decode back to that text.

    Each merge is dropped with probability ``dropout``; a different ``seed`` gives a different segmentation. Text
    is not normalized, and out-of-vocabulary characters and a literal U+2581 use byte fallback. Otherwise,
    ``dropout=0`` matches the model's standard encoding.

    Null text yields null ids and empty text yields an empty array. Rows with the same document id (even null) and
    text get the same token ids. Existing ``ids`` and ``round_trip`` columns are replaced; others are preserved.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list:
        ids = vocabulary.encode(texts, keys.to_numpy(), dropout)
        return [
            ids,
            [
                decoded == text
                for decoded, text in zip(vocabulary.decode(ids), texts.to_pylist())
            ],
        ]

    inputs = [sanitize_utf8(text_col), xxhash64(lit(seed), id_col)]
    return add_columns(
        docs,
        encode_batch,
        inputs,
        "ids array<int>, round_trip boolean",
        slice_size=1 << 18,
    )


def decode_pieces(
    encoded: DataFrame,
    vocabulary: PieceVocabulary,
    *,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_col``, replacing the column if it exists.

    A null array decodes to null. Control ids are skipped; null or unknown ids and invalid UTF-8 become U+FFFD.
    """
    return add_columns(
        encoded,
        lambda ids: [vocabulary.decode(ids)],
        [col(ids_col)],
        f"`{text_col}` string",
    )


def _pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left * 2_654_435_761 + right


@dataclass(frozen=True)
class _BpeMergeState:
    """The symbols of a text chunk, merged in place. ``salts`` holds each position's input to the dropout hash."""

    vocabulary: PieceVocabulary
    symbols: np.ndarray
    salts: np.ndarray
    skip_below: int

    def work_off(self, text_offsets: np.ndarray) -> None:
        """Split into runs at text boundaries and unlisted pairs, which no piece spans, and merge each independently."""
        pairs = np.append(self._find(self.symbols[:-1], self.symbols[1:]), -1)[
            : len(self.symbols)
        ]
        pairs[text_offsets[text_offsets > 0] - 1] = -1
        bounds = np.append(0, np.flatnonzero(pairs < 0) + 1)
        runs = np.column_stack([bounds[:-1], bounds[1:]])
        lengths = np.diff(bounds)
        for start, end in runs[lengths > _SHORT_RUN].tolist():
            self._merge_long_run(start, end)
        self._merge_short_runs(runs[(lengths > 1) & (lengths <= _SHORT_RUN)], pairs)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.vocabulary.pairs.get_indexer(_pair_key(left, right))

    def _skips(self, positions: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return (
            splitmix64(self.salts.take(positions) ^ (pairs.view(np.uint64) << 40)) >> 11
            < self.skip_below
        )

    def _merge_short_runs(self, runs: np.ndarray, pairs: np.ndarray) -> None:
        """Merge short runs in vectorized steps, each processing the top-priority candidate of every active run."""
        symbols = self.symbols
        priorities = self.vocabulary.priorities
        positions = np.arange(len(symbols) + 1)
        merge_queue = np.append(priorities.take(pairs), _NO_MERGE) | positions
        prev_pos, next_pos = positions - 1, positions + 1

        def enqueue_merges(left: np.ndarray, right: np.ndarray) -> None:
            pairs[left] = pair_indices = self._find(
                symbols.take(left), symbols.take(right)
            )
            merge_queue[left] = priorities.take(pair_indices) | left

        while len(runs):
            best = np.minimum.reduceat(merge_queue, runs.ravel())[::2]
            active = np.flatnonzero(best < _NO_MERGE)
            runs, left = runs.take(active, axis=0), best.take(active) & _POSITION_MASK
            merge_queue[left] = _NO_MERGE
            accepted = np.flatnonzero(~self._skips(left, pairs.take(left)))
            left, (starts, ends) = left.take(accepted), runs.take(accepted, axis=0).T
            right = next_pos.take(left)
            successors = next_pos.take(right)
            symbols[left], symbols[right] = (
                self.vocabulary.merged.take(pairs.take(left)),
                _ABSORBED,
            )
            merge_queue[right], next_pos[left], prev_pos[successors] = (
                _NO_MERGE,
                successors,
                left,
            )
            left_with_prev = left.compress(left > starts)
            indices_with_next = np.flatnonzero(successors < ends)
            enqueue_merges(prev_pos.take(left_with_prev), left_with_prev)
            enqueue_merges(
                left.take(indices_with_next), successors.take(indices_with_next)
            )

    def _merge_long_run(self, start: int, end: int) -> None:
        """Merge a single run in the same order as ``_merge_short_runs``, using a heap as the merge queue."""
        vocabulary = self.vocabulary
        symbols = self.symbols[start:end].tolist()
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        merge_queue: list[tuple[int, ...]] = []

        def enqueue_merge(left: int, right: int) -> None:
            if (
                left >= 0
                and right < len(symbols)
                and (key := _pair_key(symbols[left], symbols[right]))
                in vocabulary.pairs
            ):
                pair = vocabulary.pairs.get_loc(key)
                if (priority := int(vocabulary.priorities[pair])) < _NO_MERGE:
                    heapq.heappush(merge_queue, (priority, left, right, key, pair))

        for position in range(len(symbols)):
            enqueue_merge(position, position + 1)
        while merge_queue:
            _, left, right, key, pair = heapq.heappop(merge_queue)
            if (
                key == _pair_key(symbols[left], symbols[right])
                and not self._skips([start + left], np.array([pair]))[0]
            ):
                symbols[left], symbols[right] = int(vocabulary.merged[pair]), _ABSORBED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_merge(prev_pos[left], left)
                enqueue_merge(left, next_pos[left])
        self.symbols[start:end] = symbols
