"""Business rules for active, delayed and peak-hour flights and for travelling passengers."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from taxiway import labels
from taxiway.functions.columns import ColumnOrName, first_match
from taxiway.functions.numbers import integer_divide
from taxiway.functions.times import MINUTE, elapsed_micros, hour_of_day

DELAY_THRESHOLD_MINUTES = 15

# Map each report label to its inclusive range of scheduled hours.
TIME_BANDS = {
    "Madrugada (0-6)": (0, 5),
    "Manana (6-12)": (6, 11),
    "Tarde (12-18)": (12, 17),
    "Noche (18-24)": (18, 23),
}
PEAK_BANDS = {"HORA PUNTA (06-09h)": (6, 8), "HORA PUNTA (18-21h)": (18, 20)}
OFF_PEAK = "NO PUNTA"

TRAVELLING_STATES = (labels.CHECKED_IN, labels.BOARDED)


class Mode(StrEnum):
    """Calculation mode for published reports.

    ``EXACT`` keeps fractional minutes and uses interpolated percentiles and the population
    standard deviation. ``LAKE`` truncates durations to whole minutes and uses approximate
    percentiles and the sample standard deviation.
    """

    EXACT = "exact"
    LAKE = "lake"


def duration(start: ColumnOrName, end: ColumnOrName, mode: Mode = Mode.EXACT) -> Column:
    """Return elapsed microseconds, truncated toward zero to whole minutes in lake mode."""
    micros = elapsed_micros(start, end)
    return (
        integer_divide(micros, MINUTE) * MINUTE if Mode(mode) is Mode.LAKE else micros
    )


def delay(mode: Mode = Mode.EXACT) -> Column:
    """Return the flight delay in microseconds: negative if early, null without an actual time."""
    return duration("hora_programada", "hora_real", mode)


def is_delayed(
    mode: Mode = Mode.EXACT, threshold_minutes: int = DELAY_THRESHOLD_MINUTES
) -> Column:
    """Return whether a flight is marked delayed or its delay exceeds the threshold. Never null."""
    is_late = (col("estado") == labels.DELAYED) | (
        delay(mode) > threshold_minutes * MINUTE
    )
    return coalesce(is_late, lit(False))


def is_active() -> Column:
    """Return whether a flight has any status other than cancelled."""
    return col("estado") != labels.CANCELLED


def is_travelling() -> Column:
    """Return whether the ticket holder has checked in or boarded."""
    return col("estado_boarding").isin(*TRAVELLING_STATES)


def time_band(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the label of the six-hour time band containing the timestamp."""
    return _band_label(hour_of_day(timestamp, zone), TIME_BANDS, None)


def peak_band(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the label of the peak period containing the timestamp, or the off-peak label."""
    return _band_label(hour_of_day(timestamp, zone), PEAK_BANDS, OFF_PEAK)


def _band_label(
    hour: Column, bands: dict[str, tuple[int, int]], default: str | None
) -> Column:
    return first_match(
        ((hour.between(*bounds), label) for label, bounds in bands.items()), default
    )
