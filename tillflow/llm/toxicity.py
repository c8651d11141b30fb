"""Toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a sparse logistic regression over words and word stems. Each training text that mentions an identity
group is paired with copies that substitute other groups from the same category, and the loss penalises the squared
logit difference (counterfactual logit pairing; Garg et al., AIES 2019). This keeps an identity term from becoming
a predictor of toxicity just because the labelled data mostly mentions that group as a target of abuse.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    first,
    log,
    posexplode,
    xxhash64,
    zeroifnull,
)

from tillflow.llm.batches import (
    add_columns,
    code_points,
    normalize_letters,
    to_list_array,
    lengths_to_offsets,
    row_slices,
    split_words,
    set_default_batch_size,
    sanitize_utf8,
)
from tillflow.llm.logistic import CooMatrix, fit_paired_logistic, sigmoid
from tillflow.operators.rows import temp_column_name
from tillflow.storage import materialize

# Single-word identity terms, grouped by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    (
        "asexual",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
    ),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_LENGTHS = (4, 5, 7)
_SWAPS_PER_TEXT = 2
# Minimum ratio of a term's document frequency in toxic texts to that in clean texts for feature selection.
_MIN_LIFT = 3
# Scaling down the length feature regularises it more heavily, so it only matters where terms alone are misleading.
_LENGTH_SCALE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for log-scaled term counts and text length. A term ending in ``-`` is a stem."""

    weights: dict[str, float]
    length_weight: float
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    max_terms: int = 2_000,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels``.

    Samples the ``max_rows`` labelled documents with the lowest id hashes. Terms are counted over the full texts on
    the executors; only counts for the ``max_terms`` most predictive terms and the identity terms are collected to
    the driver for fitting. ``pairing`` is the weight of the counterfactual penalty; 0 disables it.

    Rows with a null id or any other label are ignored. Texts are deduplicated, and a text or id with conflicting
    labels is treated as toxic. If there are no toxic examples, the model classifies nothing as toxic.
    """
    texts = docs.select(col(id_col).alias("id"), sanitize_utf8(text_col).alias("text"))
    raw_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    valid_labels = (
        raw_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample = (
        valid_labels.join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    labelled = texts.join(broadcast(sample), "id").groupBy(
        xxhash64("text").alias("example")
    )
    examples = materialize(
        labelled.agg(first("text").alias("text"), F.max("label").alias("label")),
        "examples",
    )

    n_toxic, n_total = examples.agg(zeroifnull(F.sum("label")), count("*")).first()
    if n_toxic in (0, n_total):
        return ToxicityModel(
            {}, 0.0, float(np.log(n_total + 2) * (1 if n_toxic else -1))
        )
    identity_vocab = _extract_terms(
        pa.array(
            [term for category in identity_terms for term in category], pa.string()
        )
    )
    terms = sorted(
        {
            *_select_toxic_terms(examples, n_toxic, n_total - n_toxic, max_terms),
            *identity_vocab.drop_null().to_pylist(),
        }
    )
    return _fit_model(_with_counterfactuals(examples, identity_terms), terms, pairing)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col`` with the probability, from 0 to 1, that each full text is toxic.

    Null text is scored as an empty string. Rows are scored independently, so duplicates get the same score. Other
    columns pass through, but an existing ``score_col`` is overwritten.
    """
    terms = list(model.weights)
    weights = np.array([*model.weights.values(), model.length_weight, model.bias])

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [sigmoid(_build_features(texts, terms).times(weights))]

    return add_columns(
        docs, score_batch, [sanitize_utf8(text_col)], f"`{score_col}` double"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, text_col=text_col, score_col=score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return ``words`` followed by their stems for each stem length, with null where a word is too short."""
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "-", ""
            ),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    strings = texts.fill_null("").to_pylist()
    normalized = (
        normalize_letters(code_points("".join(strings))).tobytes().decode("utf-32-le")
    )
    bounds = pairwise(lengths_to_offsets([len(text) for text in strings]))
    return split_words(
        pa.array([normalized[start:end] for start, end in bounds], pa.string())
    )


def _count_terms(
    rows: np.ndarray, word_ids: np.ndarray, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, term ids and counts, given an id or null for each term in ``_extract_terms(vocabulary)``."""
    term_ids = (
        term_ids.fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, -1)
        .take(word_ids, axis=1)
    )
    packed_keys, counts = np.unique(
        (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _build_features(texts: pa.Array, terms: Sequence[str]) -> CooMatrix:
    """Build a sparse feature matrix with one column per term, a length column and a constant bias column."""
    rows, word_ids, vocabulary = _tokenize(texts)
    term_rows, term_ids, counts = _count_terms(
        rows,
        word_ids,
        pc.index_in(_extract_terms(vocabulary), pa.array(terms, pa.string())),
    )
    all_rows = np.arange(len(texts))
    lengths = np.bincount(rows, minlength=len(texts))
    return CooMatrix(
        np.concatenate([term_rows, all_rows, all_rows]),
        np.concatenate([term_ids, np.repeat([len(terms), len(terms) + 1], len(texts))]),
        np.concatenate(
            [
                np.log2(1 + counts),
                _LENGTH_SCALE * np.log2(1 + lengths / 100),
                np.ones(len(texts)),
            ]
        ),
        (len(texts), len(terms) + 2),
    )


def _select_toxic_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list[str]:
    """Return up to ``limit`` terms that are most overrepresented in toxic texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in row_slices(batch["text"], 1 << 20):
                rows, word_ids, vocabulary = _tokenize(batch["text"][start:end])
                terms = _extract_terms(vocabulary).dictionary_encode()
                term_rows, term_ids, _ = _count_terms(rows, word_ids, terms.indices)
                toxic_counts = np.bincount(
                    term_ids, batch["label"][start:end].to_numpy()[term_rows]
                ).astype(np.int64)
                columns = [
                    terms.dictionary,
                    toxic_counts,
                    np.bincount(term_ids) - toxic_counts,
                ]
                yield pa.record_batch(columns, ["term", "toxic", "clean"])

    set_default_batch_size(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "term string, toxic long, clean long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    lift = (col("toxic") / n_toxic) / ((col("clean") + 0.5) / (n_clean + 0.5))
    candidates = totals.filter((lift >= _MIN_LIFT) & (col("toxic") >= min(2, n_toxic)))
    top_terms = (
        candidates.orderBy(-col("toxic") * log(lift), "term").limit(limit).collect()
    )
    # Drop stems that match no more toxic texts than a longer term does; they could only add false positives.
    redundant_stems = {
        (f"{row.term[:n]}-", row.toxic)
        for row in top_terms
        for n in _STEM_LENGTHS
        if row.term[n:] != "-"
    }
    return [
        row.term for row in top_terms if (row.term, row.toxic) not in redundant_stems
    ]


def _with_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each example as ``version`` 0, followed by counterfactual versions with every identity term swapped."""
    category_by_term = {
        term: category
        for category in identity_terms
        if len(category) > 1
        for term in category
    }
    term_pattern = "|".join(category_by_term)

    def swap_identity_terms(text: str, offset: int) -> str:
        def replace_term(match: re.Match) -> str:
            category = category_by_term[match[0]]
            return category[
                (category.index(match[0]) + 1 + offset % (len(category) - 1))
                % len(category)
            ]

        return re.sub(rf"\b(?:{term_pattern})\b", replace_term, text)

    def generate_counterfactuals(texts: pa.Array) -> list[list[list[str]]]:
        lowercased = pc.utf8_lower(texts)
        has_identity_term = pc.match_substring_regex(
            lowercased, rf"(?:^|\PL)(?:{term_pattern})(?:$|\PL)"
        )
        matching_texts = pc.if_else(has_identity_term, lowercased, None).to_pylist()
        offsets = range(_SWAPS_PER_TEXT if category_by_term else 0)
        return [
            [
                (
                    [
                        swap_identity_terms(text, zlib.crc32(text.encode()) + n)
                        for n in offsets
                    ]
                    if text
                    else []
                )
                for text in matching_texts
            ]
        ]

    paired = add_columns(
        examples, generate_counterfactuals, [col("text")], "others array<string>"
    )
    all_versions = array_distinct(concat(array("text"), "others"))
    return materialize(
        paired.select(
            "example", "label", posexplode(all_versions).alias("version", "text")
        ),
        "pairs",
    )


def _fit_model(versions: DataFrame, terms: list[str], pairing: float) -> ToxicityModel:
    def featurize(texts: pa.Array) -> list[pa.ListArray]:
        features = _build_features(texts, terms)
        order = np.argsort(features.rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(features.rows))
        return [
            to_list_array(features.columns[order], offsets),
            to_list_array(features.values[order], offsets),
        ]

    featurized = add_columns(
        versions, featurize, [col("text")], "columns array<int>, values array<double>"
    )
    table = (
        featurized.drop("text")
        .toArrow()
        .sort_by([("example", "ascending"), ("version", "ascending")])
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    features = CooMatrix(
        pc.list_parent_indices(columns).to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(table), len(terms) + 2),
    )
    original_indices = np.arange(len(table)) - table["version"].to_numpy()
    # Term weights are non-negative so that benign words cannot mask abuse. The length weight is non-positive.
    signs = np.array([1] * len(terms) + [-1, 0])
    *weights, length_weight, bias = fit_paired_logistic(
        features, table["label"].to_numpy(), original_indices, pairing, signs
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight},
        length_weight,
        bias,
    )
