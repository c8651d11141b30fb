"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), trained on Spark and stored as sorted arrays."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, pairwise
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    left,
    lit,
    log2,
    pmod,
    right,
    substring,
    xxhash64,
)

from tillflow.llm.batches import (
    SPACE,
    code_points,
    normalize_letters,
    lengths_to_offsets,
    row_slices,
)
from tillflow.storage import resolve_arrow_filesystem, materialize, new_work_path

ORDER = 4
SLICE_BYTES = 2 << 20

_DISCOUNT = 0.75
# Unseen characters fall back to a uniform distribution over an alphabet of this size.
_UNSEEN_ALPHABET_SIZE = 1000
_HASH_FACTOR = 0x9E3779B97F4A7C15
_MAX_PENDING_COUNTS = 1 << 19
_SHARD_NGRAMS = 1 << 19
# Each open shard holds a file descriptor.
_MAX_OPEN_SHARDS = 512
# N-gram extraction uses about 35 bytes per character, so limit each chunk to this many characters.
_STRETCH_CHARS = SLICE_BYTES * 9 // 8


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model for one language. Stores each string's discounted probability as an n-gram and its
    backoff weight as a context, sorted by hash.

    ``shards`` lists the array files in the shared directory, and ``first_hashes`` holds the first hash of each.
    """

    first_hashes: np.ndarray
    shards: Sequence[str]

    @property
    def shares(self) -> np.ndarray:
        """The discounted probabilities from all shards, loaded into memory."""
        return np.concatenate([_open_shard(shard)[1] for shard in self.shards])

    def interpolate(
        self, hashes: np.ndarray, ngram_indices: np.ndarray, context_indices: np.ndarray
    ) -> np.ndarray:
        """Return the interpolated probability of each n-gram's last character given its context.

        ``ngram_indices`` and ``context_indices`` index into the sorted ``hashes``, one row per order, lowest first.
        """
        discounted_probs = np.zeros(len(hashes), np.float32)
        backoffs = np.ones(len(hashes), np.float32)
        bounds = pairwise([*np.searchsorted(hashes, self.first_hashes), len(hashes)])
        for shard, (start, end) in zip(self.shards, bounds):
            if start < end:
                shard_hashes, shard_probs, shard_backoffs = _open_shard(shard)
                indices = np.minimum(
                    np.searchsorted(shard_hashes, hashes[start:end]),
                    len(shard_hashes) - 1,
                )
                is_known = shard_hashes[indices] == hashes[start:end]
                discounted_probs[start:end] = np.where(
                    is_known, shard_probs[indices], 0
                )
                backoffs[start:end] = np.where(is_known, shard_backoffs[indices], 1)
        probabilities = np.full(ngram_indices.shape[1], 1 / _UNSEEN_ALPHABET_SIZE)
        for ngram_idx, context_idx in zip(ngram_indices, context_indices):
            probabilities = (
                discounted_probs[ngram_idx] + backoffs[context_idx] * probabilities
            )
        return probabilities


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count the ``ORDER``-character n-grams in ``text``, returning a ``count`` per ``corpus`` and ``gram``."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by(["corpus", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            totals.select(["corpus", "gram", "count_sum"])
            .rename_columns(tables[0].column_names)
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in batches:
            for corpus in batch["corpus"].unique():
                corpus_texts = batch["text"].filter(pc.equal(batch["corpus"], corpus))
                slices = (
                    corpus_texts[start:end]
                    for start, end in row_slices(corpus_texts, SLICE_BYTES)
                )
                for codes, ngram_ids, _ in chain.from_iterable(
                    map(_extract_ngrams, slices)
                ):
                    ngrams = pa.array(
                        np.ascontiguousarray(codes.T).view(f"<U{ORDER}").ravel(),
                        pa.string(),
                    )
                    columns = [
                        pa.repeat(corpus, len(ngrams)),
                        ngrams,
                        np.bincount(ngram_ids),
                    ]
                    pending.append(pa.table(columns, ["corpus", "gram", "count"]))
                    if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                        yield from merge_counts(pending)
                        pending = []
        yield from merge_counts(pending) if pending else []

    partial_counts = texts.select("corpus", "text").mapInArrow(
        count_partition, "corpus string, gram string, count long"
    )
    return partial_counts.groupBy("corpus", "gram").agg(F.sum("count").alias("count"))


def estimate_models(
    counts: DataFrame, max_ngrams: int | None = None
) -> dict[str, CharacterModel]:
    """Estimate one model per ``corpus`` from the materialized ``counts``.

    Lower-order n-grams use continuation counts (distinct preceding characters). All probabilities are computed
    before pruning. Tasks write model shards to the shared directory, and the driver collects only their metadata.

    If ``max_ngrams`` is set, each model is pruned to its most frequent n-grams. The pruned probability mass
    backs off to shorter contexts, so the distribution stays normalized.
    """
    suffixes = array(*(right("gram", lit(length)) for length in range(2, ORDER + 1)))
    distinct_suffixes = counts.select(
        "corpus", explode(suffixes).alias("longer")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "corpus", substring("longer", 2, ORDER).alias("gram")
    ).count()
    # Each window partition has at most one row per letter that can follow the context.
    context_window = Window.partitionBy("corpus", left("gram", F.length("gram") - 1))
    prob = (col("count") - _DISCOUNT) / F.sum("count").over(context_window)
    # Bin counts into a few hundred log-scale buckets, each split into 16 sub-buckets by hash.
    bucket = floor(4 * log2("count")) * 16 + pmod(xxhash64("gram"), lit(16))
    probs = counts.unionByName(continuation_counts).select(
        "corpus", "gram", prob.alias("share"), bucket.alias("grade")
    )
    probs = materialize(probs, "ngram-shares")
    return _write_models(
        probs if max_ngrams is None else _keep_most_frequent(probs, max_ngrams)
    )


def compute_cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-entropies in bits per character (texts by models) and the number of characters scored per text."""
    total_bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for codes, ngram_ids, counts in _extract_ngrams(texts):
        hash_parts = [
            _hash_ngrams(codes[start:end])
            for end in (ORDER, ORDER - 1)
            for start in reversed(range(ORDER))
        ]
        indices, hashes = pd.factorize(np.concatenate(hash_parts), sort=True)
        ngram_indices, context_indices = indices.reshape(2, ORDER, codes.shape[1])
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        for model_idx, model in enumerate(models):
            bits = -np.log2(model.interpolate(hashes, ngram_indices, context_indices))
            total_bits[counts > 0, model_idx] += np.add.reduceat(
                bits.take(ngram_ids), starts
            )
        lengths += counts
    return total_bits / np.maximum(lengths, 1)[:, None], lengths


def _keep_most_frequent(probs: DataFrame, max_ngrams: int) -> DataFrame:
    running_total = F.sum("count").over(
        Window.partitionBy("corpus").orderBy(desc("grade"))
    )
    top_buckets = (
        probs.groupBy("corpus", "grade")
        .count()
        .withColumn("size", running_total)
        .where(col("size") <= max_ngrams)
    )
    return probs.join(broadcast(top_buckets), ["corpus", "grade"], "left_semi")


def _write_models(probs: DataFrame) -> dict[str, CharacterModel]:
    """Partition each corpus's n-grams and contexts into equal-width hash ranges and write one shard per range."""
    sizes = probs.groupBy("corpus").count()
    output_dir = new_work_path(probs.sparkSession, "character-models")
    shard_counts = sizes.select(
        "corpus", ceil(col("count") / _SHARD_NGRAMS).alias("shards")
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            padded = "".join(
                ngram.rjust(ORDER, "\0") for ngram in batch["gram"].to_pylist()
            )
            codes = code_points(padded).reshape(-1, ORDER).T
            prob = batch["share"].to_numpy()
            for hashes, *masses in (_hash_ngrams(codes), prob, 0 * prob), (
                _hash_ngrams(codes[:-1]),
                0 * prob,
                prob,
            ):
                shard_ids = (hashes >> 32).view(np.int64) * batch[
                    "shards"
                ].to_numpy() >> 32
                columns = [batch["corpus"], shard_ids, hashes.view(np.int64), *masses]
                yield pa.record_batch(
                    columns, ["corpus", "shard", "hash", "as_gram", "as_context"]
                )

    def write_shard(shard: pa.Table) -> pa.Table:
        # Sum in a fixed order so that the model is deterministic across runs.
        shard = shard.sort_by("as_context")
        hashes, indices = np.unique(
            shard["hash"].to_numpy().view(np.uint64), return_inverse=True
        )
        as_gram, as_context = (
            np.bincount(indices, shard[name].to_numpy())
            for name in ("as_gram", "as_context")
        )
        # Each task attempt writes a unique file, and only the file returned by the successful attempt is used.
        filename, (fs, path) = uuid4().hex, resolve_arrow_filesystem(output_dir)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}") as sink:
            for values in (
                hashes.astype("<u8"),
                as_gram.astype("<f4"),
                np.maximum(1 - as_context, 1e-12).astype("<f4"),
            ):
                sink.write(values.tobytes())
        key = shard.select(["corpus", "shard"])[:1].to_pydict()
        return pa.table(
            key
            | {
                "first_hash": hashes[:1].view(np.int64),
                "uri": [f"{output_dir}/{filename}"],
            }
        )

    schema = "corpus string, shard long, hash long, as_gram double, as_context double"
    shards = (
        probs.join(broadcast(shard_counts), "corpus")
        .mapInArrow(assign_shards, schema)
        .groupBy("corpus", "shard")
    )
    manifest = sorted(
        shards.applyInArrow(
            write_shard, "corpus string, shard long, first_hash long, uri string"
        ).collect()
    )
    models = {}
    for corpus, rows in groupby(manifest, lambda row: row.corpus):
        _, _, first_hashes, uris = zip(*rows)
        models[corpus] = CharacterModel(
            np.array(first_hashes, np.int64).view(np.uint64), uris
        )
    return models


@lru_cache(_MAX_OPEN_SHARDS)
def _open_shard(uri: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Memory-map a shard's hashes, discounted probabilities and backoff weights, so a model need not fit in memory."""
    fs, path = resolve_arrow_filesystem(uri)
    if fs.type_name == "local":
        content = np.memmap(path, mode="r")
    else:
        with fs.open_input_stream(
            path
        ) as source, tempfile.TemporaryFile() as local_copy:
            shutil.copyfileobj(source, local_copy)
            local_copy.flush()
            content = np.memmap(local_copy, mode="r")
    hashes, values = np.split(np.asarray(content), 2)
    return hashes.view("<u8"), *np.split(values.view("<f4"), 2)


def _hash_ngrams(codes: np.ndarray) -> np.ndarray:
    """Hash each column of code points. Leading zeros do not affect the hash."""
    hashes = np.zeros(codes.shape[1], np.uint64)
    for row in codes:
        hashes += row
        hashes *= _HASH_FACTOR
    return hashes


def _extract_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield distinct n-grams (code point columns), the id of the n-gram ending at each character, and per-text counts.

    Each text is normalized to lowercase words, each followed by one space, and left-padded with spaces as context.
    Texts are processed in chunks, with one result per chunk and context carried over from the previous chunk.
    """
    padded = [f"{' ' * (ORDER - 1)}{text or ''} " for text in texts.to_pylist()]
    joined = "".join(padded)
    offsets = lengths_to_offsets([len(text) for text in padded])
    context = np.full(ORDER - 1, SPACE, np.uint32)
    for start in range(0, len(joined), _STRETCH_CHARS):
        codes = np.concatenate(
            [
                context,
                normalize_letters(code_points(joined[start : start + _STRETCH_CHARS])),
            ]
        )
        bounds = offsets - start + len(context)
        count_mask = codes != SPACE
        count_mask[1:] |= codes[:-1] != SPACE
        count_mask[: len(context)] = False
        keep_mask = count_mask.copy()
        padding = (np.append(0, bounds)[:, None] + np.arange(ORDER - 1)).ravel()
        keep_mask[padding[(padding >= 0) & (padding < len(keep_mask))]] = True
        codes = codes[keep_mask]
        context = codes[-len(context) :]

        if (positions := np.flatnonzero(count_mask[keep_mask][ORDER - 1 :])).size:
            windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER).T
            ngram_ids, unique_hashes = pd.factorize(
                _hash_ngrams(windows).take(positions), size_hint=1 << 16
            )
            position_by_id = np.empty(len(unique_hashes), np.int64)
            position_by_id[ngram_ids] = positions
            yield windows[:, position_by_id], ngram_ids, np.diff(
                np.searchsorted(np.flatnonzero(count_mask), bounds)
            )
