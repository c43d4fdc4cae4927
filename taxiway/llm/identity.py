"""Document keys for joining results back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, xxhash64

from taxiway.sources.scratch import Staged


def text_hash(documents: DataFrame) -> Column:
    """Hash the text to distinguish documents with a null or duplicate ``doc_id``."""
    return xxhash64(documents["text"]).alias("text_hash")


def document_join_condition(documents: DataFrame, results: DataFrame) -> Column:
    """Return the null-safe join condition for results keyed by ``doc_id`` and ``text_hash``."""
    same_text = xxhash64(documents["text"]) == results["text_hash"]
    return documents["doc_id"].eqNullSafe(results["doc_id"]) & same_text


def split_by_duplicate_id(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into rows with a unique ``doc_id`` and rows with a duplicate one.

    Null ids compare equal. The check reads only the id column, and a corpus with unique ids is
    passed through unchanged.
    """
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    staged_ids = Staged(duplicate_ids, count=count("*"))
    if not staged_ids.metrics["count"]:
        staged_ids.discard()
        return documents, documents.limit(0)
    same_id = documents["doc_id"].eqNullSafe(staged_ids.rows["doc_id"])
    return documents.join(staged_ids.rows, same_id, "anti"), documents.join(
        staged_ids.rows, same_id, "semi"
    )
