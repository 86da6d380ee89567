"""The root folder for all tables and streaming checkpoints of a deployment."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from lendlake import schemas
from lendlake.sources.filesystem import FileSystem
from lendlake.sources.table import Table

_DECLARED_SCHEMAS = {
    "card_arrivals": schemas.CARD_ARRIVALS_SCHEMA,
    "card_load_history": schemas.CARD_LOAD_HISTORY_SCHEMA,
    "card_staging": schemas.STAGING_SCHEMA,
    "card_rejects": schemas.CARD_REJECTS_SCHEMA,
    "consumed_files": schemas.CONSUMED_FILES_SCHEMA,
    "card_transactions": schemas.TRANSACTIONS_SCHEMA,
    "shifted_transactions": schemas.TRANSACTIONS_SCHEMA,
    "dq_metrics": schemas.METRICS_SCHEMA,
    "credit_strict": schemas.CREDIT_SCHEMA,
    "credit_lenient": schemas.CREDIT_SCHEMA,
    "credit_records": schemas.CREDIT_WITH_JSON_TEXT_SCHEMA,
    "credit_rejects": schemas.CREDIT_REJECTS_SCHEMA,
    "credit_load_history": schemas.CREDIT_LOAD_HISTORY_SCHEMA,
}


class Warehouse:
    """Provides access to tables by name: ``warehouse["card_transactions"].read()``.

    Each instance represents a single run. Jobs only delete files that were created through that instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.staged_in_this_run: dict[str, list[str]] = defaultdict(list)
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.root}/{name}", _DECLARED_SCHEMAS.get(name)
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        filesystem = FileSystem(self.spark, self.root)
        return (
            [name for name in filesystem.names_in(self.root) if self[name].exists()]
            if filesystem.exists(self.root)
            else []
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, such as a report, and return a DataFrame that reads from it."""
        self[name].replace(df)
        return self[name].read()

    def checkpoint(self, stream_name: str) -> str:
        """Return the stream's checkpoint location, which shares the lifecycle of the stream's target tables."""
        return f"{self.root}/checkpoints/{stream_name}"
