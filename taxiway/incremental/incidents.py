"""Upsert delivered incident documents into the incident table and its two link tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    when,
)

from taxiway.incremental.progress import (
    BASE_LABEL,
    get_lineage_table,
    get_quarantine_table,
    with_empty_lineage,
    select_rows_to_upsert,
)
from taxiway.schemas import INCIDENTS, TABLES
from taxiway.session import run_concurrently
from taxiway.sources.dataset import read_tables
from taxiway.sources.scratch import materialize, new_folder
from taxiway.sources.stored_table import StoredTable
from taxiway.transforms.deliveries import (
    select_accepted,
    validate_lines,
    select_rejected,
)
from taxiway.transforms.documents import (
    FLIGHT_LINKS,
    LINK_TABLES,
    RESOURCE_LINKS,
    with_incident_times,
    deduplicate_documents,
)


def get_link_tables(spark: SparkSession, work_dir: str) -> dict[str, StoredTable]:
    """Return both link tables, keyed by incident ID so an incident's links are replaced together."""
    return {
        name: StoredTable(
            spark, f"{work_dir}/{name}", TABLES[name].schema, ["id_incidencia"]
        )
        for name in LINK_TABLES
    }


class IncidentStore:
    """Manage the three flat incident tables in ``work_dir`` and a quarantine for invalid lines."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.incidents = get_lineage_table(spark, work_dir, TABLES["incidencia"])
        self.links = get_link_tables(spark, work_dir)
        self.quarantine = get_quarantine_table(spark, work_dir)

    def open(self, base_df: DataFrame) -> None:
        """Initialize the tables from the base documents, unless a previous run already did."""
        documents_df = deduplicate_documents(base_df)
        run_concurrently(
            self.spark,
            partial(
                self.incidents.replace,
                with_empty_lineage(with_incident_times(documents_df)),
                BASE_LABEL,
            ),
            *(
                partial(
                    self.links[name].replace,
                    extract_links(documents_df, distinct=True),
                    BASE_LABEL,
                )
                for name, extract_links in LINK_TABLES.items()
            ),
        )

    def apply(self, lines_df: DataFrame) -> None:
        """Upsert each incident and its links from its latest valid delivered line.

        The incident table tracks which lines have been applied, so it is written last. If a run
        fails before that write, the next run reprocesses the whole batch.
        """
        validated_df = materialize(validate_lines(lines_df, INCIDENTS))
        changed_df = materialize(
            select_rows_to_upsert(
                self.incidents, select_accepted(validated_df), last_wins=True
            )
        )
        changed_keys_df = changed_df.select(col("id").alias("id_incidencia"))
        run_concurrently(
            self.spark,
            partial(self.quarantine.upsert, select_rejected(validated_df)),
            *(
                partial(
                    self.links[name].upsert,
                    extract_links(changed_df, distinct=True),
                    retire=changed_keys_df,
                )
                for name, extract_links in LINK_TABLES.items()
            ),
        )
        self.incidents.upsert(with_incident_times(changed_df))

    def read(self) -> DataFrame:
        """Return incidents with their linked IDs as sorted ``recursos`` and ``vuelos`` arrays."""
        incidents_df = self.incidents.read()
        for name, column in ((RESOURCE_LINKS, "recursos"), (FLIGHT_LINKS, "vuelos")):
            links_df = self.links[name].read().toDF("id", column)
            link_arrays_df = links_df.groupBy("id").agg(
                sort_array(collect_list(column)).alias(column)
            )
            incidents_df = incidents_df.join(link_arrays_df, "id", "left").withColumn(
                column, coalesce(column, array())
            )
        return incidents_df


def upsert_incident_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert delivered incident documents and return each stored incident with its provenance."""
    base_df, lines_df = read_tables(spark, data_dir, "incidencias", "archivo_linea")
    store = IncidentStore(spark, work_dir or new_folder(spark, "incidents"))
    store.open(base_df)
    store.apply(lines_df)
    provenance = when(isnull("archivo"), "base").when(isnull("in_base"), "nuevo")
    return (
        store.read()
        .join(base_df.select("id", lit(True).alias("in_base")).distinct(), "id", "left")
        .select(
            "id",
            provenance.otherwise("reemplazado").alias("procedencia"),
            "gravedad",
            "tipo_incidencia",
            "fecha_reporte",
            "fecha_cierre",
            "recursos",
            "vuelos",
        )
    )
