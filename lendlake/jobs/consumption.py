"""Mark staged files as consumed if and only if their rows were committed to ``card_transactions``.

Two tables cannot be updated atomically, so a writer first records a claim on its files under the batch id it will
commit with. After an interruption, the next streaming or batch job marks the files as consumed if that write was
committed. Otherwise they remain pending.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.table import BatchId
from lendlake.sources.warehouse import Warehouse

_CLAIM_TABLE = "claimed_files"


def consumed_files(warehouse: Warehouse) -> DataFrame:
    """Return the consumed files, including those of a run that committed but was interrupted before recording them."""
    _record_claim(warehouse)
    return warehouse["consumed_files"].read()


def next_batch_marker(warehouse: Warehouse) -> BatchId:
    """Return the batch id for a batch job's next claim."""
    return BatchId(_CLAIM_TABLE, warehouse[_CLAIM_TABLE].version + 1)


@contextmanager
def consuming(
    warehouse: Warehouse, files: DataFrame, mark: BatchId, now: datetime
) -> Iterator[DataFrame]:
    """Claim ``files`` (one row per ``source_file``) for a block that writes ``card_transactions`` as batch ``mark``."""
    _record_claim(warehouse)
    claim_table = warehouse[_CLAIM_TABLE]
    claimed_df = files.withColumns(
        {"consumed_at": F.lit(now), "consumed_by": F.lit(mark.writer)}
    )
    claim_table.replace(claimed_df, **mark._asdict())
    yield claim_table.read()
    _record_claim(warehouse)


def _record_claim(warehouse: Warehouse) -> None:
    claim_table = warehouse[_CLAIM_TABLE]
    if claim_table.properties:
        mark = BatchId(**claim_table.properties)
        if warehouse["card_transactions"].has(mark) and not warehouse[
            "consumed_files"
        ].has(mark):
            warehouse["consumed_files"].append(claim_table.read(), mark)
