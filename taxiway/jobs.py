"""Registry of dataset jobs. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from taxiway import (
    analytics,
    incremental,
    models,
    plans,
    quality,
    reports,
    streaming,
    transforms,
)

_PACKAGES = (
    reports,
    plans,
    transforms,
    quality,
    incremental,
    streaming,
    analytics,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
