"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxiway.operators.frames import create_small_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "Two  WORDS\n",
    "no\u00a0break \u2003 em\u3000 space\u0085 \x1c nul\x00 \x00",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 \u0301a 漢字かな 🙂🙂 it's  it 's",
    "a\na\n\n \n \na \na\r\na",
    "x" * 5000,
    "la " * 200,
]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text with varied word lengths, skewed frequencies and occasional line breaks."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    words = (
        "".join("aeioutnsrl"[int(d)] for d in str(n)) * (1 + n % 4 // 2)
        for n in word_ids
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in words).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words) + 1)
        words[i : i + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def document_rows(texts) -> list[tuple]:
    """Build rows for the documents table from a dict or an iterable of (ID, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[name])


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "documents", document_rows(texts)).coalesce(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("mine") for name in names.split()})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_texts(data_dir: str, name: str = "documents") -> dict:
    """Read a table's first two columns into a dict of ID to text."""
    ids, texts = pq.read_table(f"{data_dir}/{name}.parquet").columns[:2]
    return dict(zip(ids.to_pylist(), texts.to_pylist(), strict=True))
