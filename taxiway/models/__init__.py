"""Prediction, segmentation and anomaly detection models trained on the operational data."""

from taxiway.models.anomalies import detect_resource_anomalies
from taxiway.models.demand import forecast_checkin_demand
from taxiway.models.incidents import classify_incident_type, predict_repair_time
from taxiway.models.segments import segment_passengers
from taxiway.models.travel import predict_flight_delay, predict_no_show

__all__ = [
    "classify_incident_type",
    "detect_resource_anomalies",
    "forecast_checkin_demand",
    "predict_flight_delay",
    "predict_no_show",
    "predict_repair_time",
    "segment_passengers",
]
