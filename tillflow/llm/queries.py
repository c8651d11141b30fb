"""Predefined corpus queries. Each takes a SparkSession and a data directory, and processes its full input table."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from tillflow.llm.decontamination import find_contamination
from tillflow.llm.embeddings import find_similar_vectors
from tillflow.llm.language import fit_languages, identify_language
from tillflow.llm.main_text import extract_main_text
from tillflow.llm.near_duplicates import find_near_duplicates
from tillflow.llm.packing import ByteVocabulary, write_packed
from tillflow.llm.pieces import PieceVocabulary, encode_pieces
from tillflow.llm.secrets import KINDS, SECRET_PATTERNS, scan_secrets
from tillflow.llm.tables import read_corpus_table, resolve_vocabulary_path
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.storage import new_work_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the matching benchmark item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per secret pattern, a hash of those spans, and the spans of all findings.

    A span covers the full match, so an ``assign`` span starts at its keyword. Spans are sorted by start, then kind.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def to_span(finding: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), finding.kind).alias("place")
        return struct(
            finding.match_start.alias("start"),
            kind_rank,
            finding.end.alias("end"),
            finding.kind.alias("kind"),
        )

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, to_span))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [kind for kind, _, _ in SECRET_PATTERNS]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding a 20% holdout set from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_languages(docs.filter(~_is_held_out())))
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, excluding the labels of a 20% holdout set from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_is_held_out())))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece at 10% BPE-dropout, and check that the ids decode back to its text."""
    return build_piece_report(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into shards of 2,048-token sequences in shared storage, and return the sequence index."""
    vocabulary = ByteVocabulary.load(resolve_vocabulary_path(BYTE_RANKS_FILE))
    output_dir = new_work_path(spark, "packed")
    index = write_packed(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, output_dir
    )
    return index.withColumn("folder", lit(output_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count at cosine similarity >= 0.9, and its near-duplicate group."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def build_piece_report(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` and return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``."""
    encoded = encode_pieces(
        docs, PieceVocabulary.load(resolve_vocabulary_path(PIECE_MODEL_FILE))
    )
    n_tokens = zeroifnull(array_size("ids")).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "ids", "round_trip")


def reference_sql(name: str) -> str:
    """Load the DuckDB SQL reference implementation of the query ``name``."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
