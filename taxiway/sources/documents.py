"""Read and write document collections in JSON Lines files or MongoDB."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, trim
from pyspark.sql.types import StructType

from taxiway.functions.json_text import (
    to_json_document,
    extract_verified_value,
    parse_with_checksum,
    cast_document,
)
from taxiway.operators.frames import evaluate_once
from taxiway.schemas import Collection
from taxiway.sources.folders import write_output


def with_parsed_document(
    df: DataFrame, json_col: str, schema: StructType, *, decimals_as_text: bool = False
) -> DataFrame:
    """Parse ``json_col`` into the struct column ``documento``, which is null if parsing fails.

    If an object has duplicate keys, the last value is used. Spark supports this only through a
    session config, which this function enables and does not restore.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_df = df.withColumn("documento", parse_with_checksum(col(json_col)))
    verified_df = parsed_df.withColumn(
        "documento", extract_verified_value(col("documento"), col(json_col))
    )
    typed_document = cast_document(
        col("documento"), schema, decimals_as_text=decimals_as_text
    )
    return evaluate_once(verified_df, documento=typed_document)


def read_jsonl(spark: SparkSession, path: str, collection: Collection) -> DataFrame:
    """Read a collection's JSON Lines export, skipping blank lines and failing on malformed ones."""
    lines = spark.read.text(path).select("value", "_metadata.file_path")
    parsed_df = with_parsed_document(
        lines.filter(trim("value") != ""), "value", collection.schema
    )
    parse_error = raise_error(concat(lit("unreadable document in "), "file_path"))
    return parsed_df.select(
        coalesce("documento", parse_error).alias("documento")
    ).select("documento.*")


def write_jsonl(documents: DataFrame, folder: str) -> int:
    """Write documents as compact JSON Lines, overwriting any earlier export, and return the count.

    Null subdocuments are omitted, since the presence of their key identifies the document's
    subtype. All other nulls are written.
    """
    struct_cols = [
        item.name for item in documents.schema if isinstance(item.dataType, StructType)
    ]
    return write_output(
        documents.select(to_json_document(documents.columns, struct_cols)),
        folder,
        "text",
    )


@dataclass(frozen=True)
class DocumentStore:
    """A MongoDB database identified by its URI. Requires the MongoDB Spark connector."""

    spark: SparkSession
    uri: str = field(repr=False)

    def read(self, collection: Collection) -> DataFrame:
        """Read the full collection with its declared schema, partitioned by the connector."""
        reader = self.spark.read.format("mongodb").options(**self._options(collection))
        return reader.schema(collection.schema).load()

    def load(
        self, documents: DataFrame, collection: Collection, *, replace: bool = False
    ) -> None:
        """Append the documents to the collection, or overwrite it if ``replace`` is set."""
        writer = documents.write.format("mongodb").options(**self._options(collection))
        writer.mode("overwrite" if replace else "append").save()

    def _options(self, collection: Collection) -> dict[str, str]:
        return {"connection.uri": self.uri, "collection": collection.name}
