"""Log job runs to ``task_runs``, the source table for the monitoring reports."""

import secrets
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import functions as F

from lendlake.functions.calendar import resolve_utc_now
from lendlake.operators.monitoring import FAILED, SUCCEEDED
from lendlake.sources.warehouse import Warehouse


@contextmanager
def logged_run(
    warehouse: Warehouse, task_name: str, parent_run_id: int | None = None
) -> Iterator[int]:
    """Log the block as one task run, whether it succeeds or fails. Yields the run ID for downstream runs and retries.

    Only the exception type is logged, because Spark's error messages include the offending data values.
    """
    run_id = secrets.randbits(63)
    started_at = resolve_utc_now()
    start_monotonic = time.monotonic()
    error_type = None
    try:
        yield run_id
    except BaseException as exc:
        error_type = type(exc).__name__
        raise
    finally:
        run_columns = {
            "run_id": F.lit(run_id).cast("long"),
            "task_name": F.lit(task_name),
            "parent_run_id": F.lit(parent_run_id).cast("long"),
            "scheduled_time": F.lit(started_at),
            "execution_time": F.lit(
                round((time.monotonic() - start_monotonic) * 1000)
            ).cast("long"),
            "run_state": F.lit(FAILED if error_type else SUCCEEDED),
            "error_message": F.lit(error_type).cast("string"),
        }
        warehouse["task_runs"].append(
            warehouse.spark.range(1, numPartitions=1).select().withColumns(run_columns)
        )
