"""Entity resolution for passenger records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, trim

from taxiway.operators.components import with_components
from taxiway.operators.frames import union_all
from taxiway.operators.joins import skew_join
from taxiway.sources.dataset import read_table

# Sentinel value that the passenger system stores for an unknown date of birth.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def resolve_identities(passengers: DataFrame) -> DataFrame:
    """Assign each record the lowest id in its connected component of matching records.

    Records match on identity document, or on full name and date of birth.
    """
    text_columns = ("tipo_documento", "numero_documento", "nombre", "apellido")
    normalized = passengers.withColumns(
        {name: lower(trim(name)) for name in text_columns}
    )
    has_document = col("numero_documento") != ""
    has_name_and_birth_date = (
        (col("nombre") != "")
        & (col("apellido") != "")
        & (col("fecha_nacimiento") != lit(UNKNOWN_BIRTH_DATE))
    )
    edges = union_all(
        [
            _build_match_edges(
                normalized, has_document, ["tipo_documento", "numero_documento"]
            ),
            _build_match_edges(
                normalized,
                has_name_and_birth_date,
                ["nombre", "apellido", "fecha_nacimiento"],
            ),
        ]
    )
    clusters = with_components(passengers.select("id_persona"), edges)
    return clusters.toDF("id_persona", "id_identidad", "registros")


def _build_match_edges(
    passengers: DataFrame, has_valid_key: Column, match_keys: list[str]
) -> DataFrame:
    """Link each record to the lowest id with the same key: one edge per record, not per pair."""
    candidates = passengers.filter(has_valid_key).select("id_persona", *match_keys)
    duplicate_keys = (
        candidates.groupBy(*match_keys)
        .agg(F.min("id_persona").alias("first"), count("*").alias("records"))
        .filter(col("records") > 1)
    )
    return skew_join(candidates, duplicate_keys, match_keys).select(
        "id_persona", "first"
    )


def passenger_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passenger records that share an identity document, or a name and date of birth."""
    return resolve_identities(read_table(spark, data_dir, "pasajero"))
