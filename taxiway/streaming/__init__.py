"""Structured Streaming jobs that incrementally update stored tables."""

from taxiway.streaming.checkins import (
    stream_counter_sessions,
    stream_fee_accrual,
    stream_ticket_checkin_match,
)
from taxiway.streaming.files import stream_baggage_file_load
from taxiway.streaming.flights import stream_flight_status, stream_hourly_delays
from taxiway.streaming.incidents import (
    stream_incident_flatten,
    stream_resource_severity,
)

__all__ = [
    "stream_baggage_file_load",
    "stream_counter_sessions",
    "stream_fee_accrual",
    "stream_flight_status",
    "stream_hourly_delays",
    "stream_incident_flatten",
    "stream_resource_severity",
    "stream_ticket_checkin_match",
]
