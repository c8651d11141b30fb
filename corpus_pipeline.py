"""Corpus pipeline: remove toxic, near-duplicate and benchmark-contaminated documents, redact secrets, and tokenize.

Each stage takes the session, the previous stage's output, and the input table directory. Every stage except the
last preserves the input columns. Null and empty texts pass through every stage, exact duplicate rows are removed
during near-duplicate removal, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.queries import build_piece_report
from tillflow.llm.secrets import redact_secrets
from tillflow.llm.tables import read_corpus_table
from tillflow.llm.toxicity import drop_toxic, fit_toxicity
from tillflow.operators.rows import temp_column_name
from tillflow.session import create_session
from tillflow.storage import discarding_intermediates, get_shared_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, recomputing ``n_chars`` where the text changes."""
    original_text_col = temp_column_name()
    masked = redact_secrets(docs.withColumn(original_text_col, col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        text_changed = col("text") != col(original_text_col)
        masked = masked.withColumn(
            "n_chars", when(text_changed, length).otherwise(col("n_chars"))
        )
    return masked.drop(original_text_col)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE-dropout, verified by round-trip decoding."""
    return build_piece_report(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared directory and read back. The previous stage's output is
    deleted after the write, so at most two copies of the corpus are stored at a time.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = get_shared_dir(spark).new_child(f"corpus-{name}")
        with discarding_intermediates():
            result = stage(spark, docs, data_dir)
            result.write.parquet(output.uri)
        if previous_output:
            previous_output.discard()
        docs = spark.read.schema(result.schema).parquet(output.uri)
        previous_output = output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as SentencePiece ids."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
