"""Export stored records in their source formats, with masking policies applied for the given role."""

from lendlake.jobs.privacy import read_as
from lendlake.operators.credit.customers import with_customer
from lendlake.sources.card_stage import RECORDS_PER_FILE, write_arrays
from lendlake.sources.credit_feed import write_json_lines
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.warehouse import Warehouse


def export_cards(
    warehouse: Warehouse,
    stage: str,
    records_per_file: int = RECORDS_PER_FILE,
    role: str | None = None,
) -> None:
    """Export ``card_transactions`` to a stage as gzip files, each containing one JSON array."""
    write_arrays(
        repartition_small_table(read_as(warehouse, "card_transactions", role)),
        stage,
        records_per_file,
    )


def export_credit(
    warehouse: Warehouse,
    folder: str,
    table: str = "credit_lenient",
    compression: str = "gzip",
    role: str | None = None,
) -> None:
    """Export a credit table to a folder as JSON Lines."""
    write_json_lines(
        with_customer(read_as(warehouse, table, role)), folder, compression
    )
