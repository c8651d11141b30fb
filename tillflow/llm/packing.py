"""Pack token ids into binary shards of training sequences using best-fit decreasing (Ding et al., ICML 2024).

A document is split only if it exceeds the sequence length, and no tokens are dropped. Each task tokenizes its
rows, then packs and writes one shard at a time, so neither text nor tokens are shuffled.

A shard is an uncompressed ``.npz`` file containing these arrays:

* ``input_ids``: one row per sequence, padded with the end-of-text id
* ``cu_seqlens``: the cumulative lengths of all segments and padding runs, as offsets into the flattened matrix
* ``position_resets``: the row and column at which each segment starts
* ``doc_ids``, ``doc_offsets`` and ``lengths``: each segment's document id, offset in that document, and length
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.llm.batches import to_list_array, lengths_to_offsets, sanitize_utf8
from tillflow.storage import resolve_arrow_filesystem

# Pre-tokenization pattern used by the 50,257-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

INDEX_SCHEMA = (
    "shard string, row int, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>, ids_sha256 string"
)

_PASSAGE_CHARS = 1 << 14
_LAST_WORD_START = re.compile(r"(?s).+(?= \S)")
_ONE_PRE_TOKEN = r"(?s).+"


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary. The end-of-text id is the highest rank plus one."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, rank_file: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Load a ``.tiktoken`` file. The file only needs to exist on the driver."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1


def write_packed(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    output_dir: str,
    *,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the texts as packed shards under a new ``output_dir`` and return an index with one row per sequence.

    ``output_dir`` is an absolute path or a URI accessible to both Spark and Arrow. A task buffers about
    ``shard_tokens`` ids plus one document at a time. Shards are named by partition and content hash and written
    atomically. The index is committed last and only the shards it lists are valid, so task retries are safe.

    In the index, ``cu_seqlens`` is relative to the start of the row and excludes padding, and ``ids_sha256``
    is the digest of the row's bytes.

    The end-of-text id is appended to every text, so an empty text yields only that id; null texts are skipped.
    A null id stays null in the index and is -1 in the shard. Rows are not deduplicated, and segments of equal
    length are placed in input order. Other columns are ignored. Empty input yields an empty index and no shards.
    """
    if min(sequence_length, shard_tokens) < 1:
        raise ValueError("sequence_length and shard_tokens must be positive")
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    pad_token_id = vocabulary.end_of_text

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_number, documents in enumerate(
            _group_into_shards(_tokenize_documents(batches, vocabulary), shard_tokens)
        ):
            arrays, doc_ids = _pack_shard(documents, sequence_length, pad_token_id)
            shard_name = _save_shard(
                arrays,
                output_dir,
                f"{TaskContext.get().partitionId():06d}-{shard_number:03d}",
            )
            yield pa.record_batch(
                _index(shard_name, arrays, doc_ids), schema.names
            ).cast(schema)

    texts = docs.select(
        col(id_col).cast("long").alias("id"), sanitize_utf8(text_col).alias("text")
    )
    texts.mapInArrow(pack_partition, INDEX_SCHEMA).write.parquet(f"{output_dir}/index")
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{output_dir}/index")


def read_shard(dataset_dir: str, shard_name: str) -> dict[str, np.ndarray]:
    """Load a shard's arrays and add ``position_ids``, each token's position within its segment or padding run."""
    filesystem, path = resolve_arrow_filesystem(dataset_dir)
    with filesystem.open_input_file(f"{path}/shards/{shard_name}") as source:
        arrays = dict(np.load(source))
    bounds = arrays["cu_seqlens"]
    shape = arrays["input_ids"].shape
    return arrays | {
        "position_ids": (
            np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        ).reshape(shape)
    }


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Return each item's bin and offset, placing items longest first into the fullest bin they fit in.

    A segment tree indexed by free space finds that bin in O(log ``capacity``) time. A leaf stores its free space
    value if some bin has exactly that much left, and each internal node stores the maximum of its children.
    """
    n_leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * n_leaves)
    bins_by_free_space = defaultdict(list)
    n_bins = 0

    def update_tree(free_space: int) -> None:
        node = n_leaves + free_space
        tree[node] = free_space if bins_by_free_space[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    placements = np.zeros((len(lengths), 2), np.int64)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        length, node = lengths[item], 1
        if tree[node] >= length:
            while node < n_leaves:
                node = 2 * node + (tree[2 * node] < length)
            free_space = node - n_leaves
            bin_id = bins_by_free_space[free_space].pop()
            update_tree(free_space)
        else:
            bin_id, free_space, n_bins = n_bins, capacity, n_bins + 1
        placements[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        update_tree(free_space - length)
    return placements


Document = tuple[int | None, np.ndarray]


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: ByteVocabulary
) -> Iterator[Document]:
    @cache
    def get_encoder(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
        )

    end_of_text = np.array([vocabulary.end_of_text], np.uint32)
    token_dtype = "<u2" if end_of_text[0] < 1 << 16 else "<u4"
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            if text.is_valid:
                passages = _split_passages(text.as_py(), vocabulary.pattern)
                token_chunks = [
                    get_encoder(pattern).encode_to_numpy(passage, disallowed_special=())
                    for passage, pattern in passages
                ]
                yield doc_id, np.concatenate([*token_chunks, end_of_text]).astype(
                    token_dtype
                )


def _split_passages(text: str, pattern: str) -> Iterator[tuple[str, str]]:
    """Yield (passage, split pattern) pairs, splitting long text at pre-token boundaries to preserve its token ids.

    A pre-token longer than the passage limit is encoded whole, because splitting it could change its ids.
    """
    start = 0
    while len(text) - start > _PASSAGE_CHARS:
        if match := _LAST_WORD_START.match(text, start, start + _PASSAGE_CHARS):
            end, passage_pattern = match.end(), pattern
        else:
            end, passage_pattern = _find_last_boundary(text, start, pattern)
        yield text[start:end], passage_pattern
        start = end
    yield text[start:], pattern


def _find_last_boundary(text: str, start: int, pattern: str) -> tuple[int, str]:
    """Return the end offset of a passage with no word start, and a pattern that preserves its pre-tokenization."""
    pre_tokens = regex.finditer(pattern, text, pos=start)
    first = next(pre_tokens, None)
    boundary = first.end() if first else len(text), _ONE_PRE_TOKEN
    for pre_token in pre_tokens:
        if (end := pre_token.end()) > start + _PASSAGE_CHARS:
            break
        # Whitespace is matched with a lookahead, so it would split differently at the end of a passage.
        if not text[end - 1].isspace():
            boundary = end, pattern
    return boundary


def _group_into_shards(
    documents: Iterable[Document], shard_tokens: int
) -> Iterator[list[Document]]:
    shard, size = [], 0
    for document in documents:
        shard.append(document)
        # Count each document as at least 64 tokens to also bound the number of buffered documents.
        size += max(len(document[1]), 64)
        if size >= shard_tokens:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _pack_shard(
    documents: list[Document], sequence_length: int, pad_token_id: int
) -> tuple[dict[str, np.ndarray], pa.Array]:
    """Pack documents into a shard and return its arrays and per-segment document ids, with nulls preserved."""
    segments = [
        (doc_id, offset, ids[offset : offset + sequence_length])
        for doc_id, ids in documents
        for offset in range(0, len(ids), sequence_length)
    ]
    placements = best_fit_decreasing(
        [len(ids) for _, _, ids in segments], sequence_length
    )
    order = np.lexsort(placements.T[::-1])
    doc_ids, doc_offsets, segment_tokens = zip(*(segments[index] for index in order))
    placements = placements[order]
    lengths = np.array([len(ids) for ids in segment_tokens])
    doc_ids = pa.array(doc_ids, pa.int64())

    input_ids = np.full(
        (placements[-1, 0] + 1, sequence_length), pad_token_id, segment_tokens[0].dtype
    )
    for (row, column), ids in zip(placements.tolist(), segment_tokens):
        input_ids[row, column : column + len(ids)] = ids
    starts = placements @ [sequence_length, 1]
    arrays = {
        "input_ids": input_ids,
        "cu_seqlens": np.unique(
            np.concatenate([starts, starts + lengths, [input_ids.size]])
        ),
        "position_resets": placements,
        "doc_ids": doc_ids.fill_null(-1).to_numpy(),
        "doc_offsets": np.array(doc_offsets),
        "lengths": lengths,
    }
    return arrays, doc_ids


def _index(shard_name: str, arrays: dict[str, np.ndarray], doc_ids: pa.Array) -> list:
    input_ids, (rows, columns) = arrays["input_ids"], arrays["position_resets"].T
    offsets = lengths_to_offsets(np.bincount(rows))
    ends = columns + arrays["lengths"]
    return [
        pa.repeat(shard_name, len(input_ids)),
        np.arange(len(input_ids)),
        ends[offsets[1:] - 1],
        [[0, *ends[start:stop].tolist()] for start, stop in pairwise(offsets)],
        *(
            to_list_array(values, offsets)
            for values in (
                np.ascontiguousarray(columns),
                doc_ids,
                arrays["doc_offsets"],
            )
        ),
        [hashlib.sha256(row).hexdigest() for row in input_ids],
    ]


def _save_shard(arrays: dict[str, np.ndarray], output_dir: str, prefix: str) -> str:
    digest = hashlib.sha256()
    for values in arrays.values():
        digest.update(values)
    shard_name, (filesystem, path) = (
        f"{prefix}-{digest.hexdigest()[:16]}.npz",
        resolve_arrow_filesystem(output_dir),
    )
    filesystem.create_dir(f"{path}/shards")
    temp_path = f"{path}/shards/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink:
        np.savez(sink, **arrays)
    filesystem.move(temp_path, f"{path}/shards/{shard_name}")
    return shard_name
