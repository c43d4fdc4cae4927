"""Streaming tables built from incident documents, which may be delivered more than once.

Documents are deduplicated within each micro-batch, using partial aggregation before the shuffle,
and then against the stored ids. Streaming ``dropDuplicates`` would shuffle every duplicate of a
document to a single task.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_sub, explode, lit, sequence

from taxiway.functions.incidents import (
    affected_resource_ids,
    is_critical,
    severity_weight,
)
from taxiway.functions.times import parse_time, utc_date
from taxiway.incremental.incidents import get_link_tables
from taxiway.reports.resources import WINDOW_DAYS
from taxiway.schemas import INCIDENTS, TABLES
from taxiway.session import run_concurrently
from taxiway.sources.dataset import BYTES_PER_BATCH, stream_table
from taxiway.sources.scratch import Staged, new_folder
from taxiway.sources.stored_table import StoredTable
from taxiway.streaming.job import StreamJob
from taxiway.transforms.documents import (
    FLIGHT_LINKS,
    LINK_TABLES,
    RESOURCE_LINKS,
    has_required_fields,
    get_reported_incidents,
)


class IncidentFlattening(StreamJob):
    """Maintain the incident table and its two link tables, storing each valid incident once."""

    def __init__(self, documents: DataFrame, work_dir: str):
        super().__init__(documents, work_dir)
        self.incidents = StoredTable(
            self.spark, f"{work_dir}/incidencia", TABLES["incidencia"].schema, ["id"]
        )
        self.links = get_link_tables(self.spark, work_dir)
        self.quarantine = StoredTable(
            self.spark, f"{work_dir}/cuarentena", INCIDENTS.schema
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        is_valid = (
            has_required_fields(INCIDENTS) & parse_time("fecha_reporte").isNotNull()
        )
        valid_df = get_reported_incidents(
            batch_df.filter(has_required_fields(INCIDENTS))
        )
        with Staged(
            valid_df.join(self.incidents.read(near=batch_df), "id", "anti")
        ) as new_df:
            run_concurrently(
                self.spark,
                partial(
                    self.quarantine.append, batch_df.filter(~is_valid), batch_label
                ),
                *(
                    partial(
                        self.links[name].append,
                        build_links(new_df, distinct=True),
                        batch_label,
                    )
                    for name, build_links in LINK_TABLES.items()
                ),
            )
            # Write incidents last, so a stored incident always has its links and a batch retried
            # after a partial failure still treats its incidents as new.
            self.incidents.append(new_df, batch_label)

    def result(self) -> DataFrame:
        incidents_df = self.incidents.read().drop("descripcion")
        for name, count_col in ((RESOURCE_LINKS, "recursos"), (FLIGHT_LINKS, "vuelos")):
            counts_df = (
                self.links[name]
                .read()
                .groupBy("id_incidencia")
                .count()
                .toDF("id", count_col)
            )
            incidents_df = incidents_df.join(counts_df, "id", "left").fillna(
                0, [count_col]
            )
        return incidents_df


class ResourceSeverity(StreamJob):
    """Maintain incident metrics per resource over seven-day windows starting at each midnight."""

    # The date leads the key because a batch touches many resources but only a few days.
    _KEY = ("inicio", "recurso_id")
    _FIGURES = ("incidencias", "severidad_ponderada", "criticas")

    def __init__(self, documents: DataFrame, work_dir: str):
        projected_df = documents.select(
            "id", "gravedad", "fecha_reporte", "afecta_recursos"
        )
        super().__init__(projected_df, work_dir)
        self.counted = StoredTable(
            self.spark, f"{work_dir}/contadas", "id bigint", ["id"]
        )
        self.windows = StoredTable(
            self.spark,
            f"{work_dir}/ventanas",
            "recurso_id bigint, inicio date, incidencias bigint, severidad_ponderada bigint,"
            " criticas bigint",
            self._KEY,
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        processed_ids_df = self.counted.read(near=batch_df)
        with Staged(
            get_reported_incidents(batch_df).join(processed_ids_df, "id", "anti")
        ) as new_df:
            increments_df = self._additions(new_df)
            existing_df = self.windows.read(near=increments_df).join(
                increments_df, list(self._KEY), "semi"
            )
            totals_df = (
                increments_df.unionByName(existing_df)
                .groupBy(*self._KEY)
                .agg(*(F.sum(name).alias(name) for name in self._FIGURES))
            )
            self.windows.upsert(totals_df, batch_label)
            # Record the ids last, so a retried batch treats the same incidents as new.
            self.counted.append(new_df, batch_label)

    def result(self) -> DataFrame:
        return self.windows.read()

    def _additions(self, incidents_df: DataFrame) -> DataFrame:
        """Aggregate by resource and day, then emit one row for each window containing that day."""
        return (
            incidents_df.withColumn("recurso_id", explode(affected_resource_ids()))
            .groupBy("recurso_id", utc_date("fecha_reporte").alias("day"))
            .agg(
                count("*").alias("incidencias"),
                F.sum(severity_weight()).alias("severidad_ponderada"),
                count_if(is_critical()).alias("criticas"),
            )
            .withColumn("age", explode(sequence(lit(0), lit(WINDOW_DAYS - 1))))
            .select(
                "recurso_id", date_sub("day", "age").alias("inicio"), *self._FIGURES
            )
        )


def stream_incident_flatten(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Flatten the incident document stream and return each incident with its link counts."""
    documents = stream_table(spark, data_dir, INCIDENTS.name, batch_bytes)
    return IncidentFlattening(
        documents, work_dir or new_folder(spark, "stream")
    ).catch_up()


def stream_resource_severity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Compute severity-weighted incident metrics per resource over sliding seven-day windows."""
    documents = stream_table(spark, data_dir, INCIDENTS.name, batch_bytes)
    return ResourceSeverity(
        documents, work_dir or new_folder(spark, "stream")
    ).catch_up()
