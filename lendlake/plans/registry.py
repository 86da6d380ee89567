"""Registry of all named queries, for lookup at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans import (
    card_ingest,
    card_maintenance,
    card_quality,
    card_reports,
    card_staging,
    credit_ingest,
    monitoring,
    privacy,
    scoring,
    streams,
)

MODULES = (
    card_ingest,
    card_staging,
    card_maintenance,
    card_quality,
    card_reports,
    credit_ingest,
    streams,
    privacy,
    monitoring,
    scoring,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
