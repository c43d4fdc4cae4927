"""Jobs that run the operators on a dataset's tables with production settings.

When an operator's output is as large as the corpus, the job returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from taxiway.llm.chat_format import format_conversations
from taxiway.llm.decontamination import (
    build_contamination_report,
    find_contaminated_passages,
)
from taxiway.llm.filter_audit import (
    audit_filters,
    compute_document_metrics,
    with_label_flags,
)
from taxiway.llm.importance import Features, sample_by_importance, fit_importance_model
from taxiway.llm.jaccard_join import find_similarity_clusters
from taxiway.llm.license_scan import scan_licenses
from taxiway.llm.packing import tokenize_and_chunk, assign_chunk_positions
from taxiway.llm.quality_classifier import train_quality_model
from taxiway.llm.quality_rules import apply_quality_rules, build_language_profiles
from taxiway.llm.secret_examples import generate_synthetic_findings
from taxiway.llm.secret_scan import Forest, find_secrets, train_forest
from taxiway.llm.substring_dedup import remove_repeated_substrings
from taxiway.llm.suffix_dedup import remove_later_repeats
from taxiway.llm.token_store import read_token_store, write_token_store
from taxiway.llm.tokens import Vocabulary
from taxiway.sources import folders
from taxiway.sources.dataset import read_table_with_inferred_schema, table_path
from taxiway.sources.scratch import new_folder

MIN_QUALITY = 0.3
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
STORE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with the supporting findings."""
    scanned = scan_licenses(
        read_table_with_inferred_schema(spark, data_dir, "documents")
    )
    return scanned.select("doc_id", "licenses", "license_family", "license_findings")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(
        read_table_with_inferred_schema(spark, data_dir, "conversations")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the items hit."""
    documents = read_table_with_inferred_schema(spark, data_dir, "documents")
    passages = find_contaminated_passages(
        documents, read_table_with_inferred_schema(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(
        sort_array(col("item_ids").cast("array<string>")), ",", ""
    )
    return build_contamination_report(documents, passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language profile distances and filter decision."""
    documents = read_table_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    evaluated = apply_quality_rules(documents, build_language_profiles(documents))
    detail_cols = [
        "char_distance",
        "word_distance",
        "char_limit",
        "word_limit",
        "judged_as",
    ]
    return evaluated.select(
        *evaluated.drop("text", "lang", *detail_cols).columns, *detail_cols
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word spans, and hash the remaining text."""
    cleaned = remove_repeated_substrings(
        read_table_with_inferred_schema(spark, data_dir, "documents"), window=35
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}+|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def token_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's location and checksum."""
    folder = folder or new_folder(spark, "tokens")
    vocabulary = Vocabulary.load(STORE_TOKENIZER, EOS_TOKEN_ID, tokenizer_dir)
    write_token_store(
        read_table_with_inferred_schema(spark, data_dir, "documents"),
        folder,
        vocabulary,
    )
    return _with_checksum(read_token_store(spark, folder))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate secret in the documents, with the forest model's prediction."""
    forest = fit_secret_forest(spark, data_dir)
    return find_secrets(
        read_table_with_inferred_schema(spark, data_dir, "documents"), forest
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document chunk, with a checksum of its token ids."""
    vocabulary = Vocabulary.load(PACKING_TOKENIZER, EOS_TOKEN_ID, tokenizer_dir)
    documents = read_table_with_inferred_schema(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(documents, vocabulary, SEQUENCE_LENGTH)
    return assign_chunk_positions(_with_checksum(chunks), SEQUENCE_LENGTH)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    documents = read_table_with_inferred_schema(spark, data_dir, "documents")
    model = train_quality_model(documents, load_training_labels(spark, data_dir))
    scored = documents.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    documents = read_table_with_inferred_schema(spark, data_dir, "documents")
    return find_similarity_clusters(documents, shingle_words=4, threshold=0.85).drop(
        "text_hash"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte windows, and hash the remainder."""
    cleaned = remove_later_repeats(
        read_table_with_inferred_schema(spark, data_dir, "documents"), window=100
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance for the benchmark and its rank in a 10% sample."""
    documents = read_table_with_inferred_schema(spark, data_dir, "documents")
    target = read_table_with_inferred_schema(spark, data_dir, "benchmark")
    model = fit_importance_model(
        documents, target, Features(max_words=1, buckets=10_000)
    )
    sampled = sample_by_importance(
        documents, model, percent=10, min_words=20, seed=2024
    )
    return sampled.drop("n_words", "text_hash")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per language for every ordering of five filters, with good and toxic counts.

    A rejects short texts, B repetitive texts, C excessive capitals, D markup symbols and E exact
    duplicates.
    """
    metrics = compute_document_metrics(
        read_table_with_inferred_schema(spark, data_dir, "documents"), col("lang")
    )
    labels = read_table_with_inferred_schema(spark, data_dir, "labels")
    labeled = with_label_flags(
        metrics, labels, good=col("quality") == 1, toxic=col("toxic") == 1
    )
    reject_conditions = {
        "A": col("n_words") < 200,
        "B": 100 * col("n_distinct_words") < 50 * col("n_words"),
        "C": 100 * col("n_capitals") > 3 * col("n_chars"),
        "D": col("has_symbol"),
        "E": col("is_copy"),
    }
    loss_conditions = {"good_lost": col("good"), "toxic_lost": col("toxic")}
    return audit_filters(labeled, reject_conditions, col("part"), loss_conditions)


JOBS = {
    job.__name__: job
    for job in (
        license_scan,
        formatted_chats,
        benchmark_contamination,
        quality_verdicts,
        substring_dedup,
        token_export,
        secret_findings,
        sequence_packing,
        quality_scores,
        near_duplicate_classes,
        suffix_dedup,
        importance_resampling,
        filter_interactions,
    )
}


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's labels, excluding the 20% held out for model evaluation."""
    return read_table_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_is_held_out()
    )


def fit_secret_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Train a forest on the dataset's reviewed ``findings``, falling back to synthetic examples."""
    if folders.exists(spark, table_path(data_dir, "findings")):
        return train_forest(
            read_table_with_inferred_schema(spark, data_dir, "findings")
        )
    return train_forest(generate_synthetic_findings(spark))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
