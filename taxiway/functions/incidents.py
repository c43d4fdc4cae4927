"""Column expressions for incident documents."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, col, lit, sort_array

from taxiway import labels
from taxiway.functions.columns import map_value

RESOURCE_IDS = "afecta_recursos.recurso_id"
FLIGHT_IDS = "retrasa_vuelos.vuelo_id"


def severity_weight() -> Column:
    """Return the severity weight (1 to 4), defaulting to 1 for a null or unknown severity."""
    return map_value("gravedad", labels.SEVERITY_WEIGHTS, default=1)


def is_critical() -> Column:
    """Return whether an incident has the highest severity. Never null."""
    return col("gravedad").eqNullSafe(labels.CRITICAL)


def affected_resource_ids() -> Column:
    """Return an incident's distinct resource IDs as a sorted array, empty rather than null."""
    return _sorted_distinct_ids(RESOURCE_IDS)


def delayed_flight_ids() -> Column:
    """Return an incident's distinct flight IDs as a sorted array, empty rather than null."""
    return _sorted_distinct_ids(FLIGHT_IDS)


def _sorted_distinct_ids(ids_col: str) -> Column:
    non_null_ids = array_except(ids_col, array(lit(None).cast("bigint")))
    return coalesce(sort_array(non_null_ids), array())
