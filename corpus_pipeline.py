"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. The cheap quality filter runs first to reduce the join
input. Secrets are redacted after deduplication and decontamination, which need the original text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from taxiway.llm import jobs
from taxiway.llm.decontamination import drop_contaminated
from taxiway.llm.jaccard_join import drop_near_duplicates
from taxiway.llm.packing import pack_sequences
from taxiway.llm.quality_classifier import train_quality_model
from taxiway.llm.secret_scan import redact_secrets
from taxiway.llm.tokens import Vocabulary
from taxiway.session import build_session
from taxiway.sources.dataset import read_table_with_inferred_schema
from taxiway.sources.folders import write_new
from taxiway.sources.scratch import Staged, clear_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on the dataset's labels and filter out low-scoring rows.

    Null text is scored as empty text, and long text is not truncated. The threshold is inclusive.
    Without labelled documents no rows are dropped, so empty input returns empty output. Duplicate
    rows are kept or dropped together. All columns are preserved, regardless of name.
    """
    model = train_quality_model(docs, jobs.load_training_labels(spark, data_dir))
    return docs.filter(model.score(col("text")) >= jobs.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows with null or blank text or a null id are always kept. Otherwise, at most one row per id is
    kept. Long text is not truncated, and empty input returns empty output. All columns are
    preserved, regardless of name.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Rows with null or blank text are kept. Each row is checked on its own full text, regardless of
    id or length. An empty benchmark drops nothing, and empty input returns empty output. All
    columns are preserved, regardless of name.
    """
    return drop_contaminated(
        docs, read_table_with_inferred_schema(spark, data_dir, "benchmark")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``.

    All rows are kept, including duplicates, and empty input returns empty output. Null and empty
    text is unchanged, and long text is scanned in full. All other columns are preserved, regardless
    of name.
    """
    redacted = redact_secrets(docs, jobs.fit_secret_forest(spark, data_dir))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row and pack the resulting chunks into sequences.

    Null or empty text becomes a single EOS token, and long text is chunked without losing tokens.
    Duplicate rows are each packed. Empty input produces no sequences, and columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    vocabulary = Vocabulary.load(jobs.PACKING_TOKENIZER, jobs.EOS_TOKEN_ID)
    return pack_sequences(docs, vocabulary, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output for the next."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    staged = None
    for _, stage in STAGES:
        previous = staged
        staged = Staged(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs = staged.rows
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the dataset's folder")
    parser.add_argument("output", help="a new folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    try:
        write_new(run_pipeline(spark, args.data), args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
