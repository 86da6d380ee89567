"""Read a dataset: a point-in-time export stored as a folder with one ``<name>.parquet`` per table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.filesystem import literal
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.scratch import create_scratch_folder
from lendlake.sources.warehouse import Warehouse

# Default snapshot time of a dataset. Named queries use it as the current time unless the caller overrides it.
AS_OF = datetime(2026, 1, 15, 3, tzinfo=UTC)

TABLES = {
    "card_files": "file_name string, modified_at timestamp, file_text string",
    "card_staging": "row_id bigint, source_file string, ingested_at timestamp, raw_json string",
    "consumed_files": "source_file string, consumed_at timestamp",
    "card_transactions": """
        transaction_id bigint, transaction_type string, amount decimal(38,0), currency string,
        transaction_ts timestamp, approved boolean, card_number string, merchant_id bigint,
        source_file string, loaded_at timestamp""",
    "credit_feed": "line_id bigint, feed_file string, line_text string",
    "credit_staged": """
        batch_file string, sender string, txid string, record_ts string, credit_product string,
        loan_amount double, interest_rate double, tenor_months bigint, payment_status string,
        days_past_due bigint, last_payment_date string, monthly_transactions bigint,
        avg_transaction_amount double, common_category string, customer_json string""",
    "credit_records": """
        txid string, record_ts timestamp_ntz, credit_product string, loan_amount decimal(18,2),
        interest_rate decimal(5,2), tenor_months bigint, payment_status string, days_past_due bigint,
        last_payment_date date, monthly_transactions bigint, avg_transaction_amount decimal(10,2),
        common_category string, customer_json string""",
    "task_runs": """
        run_id bigint, task_name string, parent_run_id bigint, scheduled_time timestamp,
        execution_time bigint, run_state string, error_message string""",
    "query_log": """
        query_id bigint, query_text string, role_name string, run_id bigint, start_time timestamp,
        total_elapsed_time bigint, execution_status string""",
    "privacy_requests": """
        request_id bigint, request_type string, card_number string, email string, received_at timestamp""",
}


class Dataset:
    """Reads the tables of a dataset and creates sandboxes in which jobs can modify them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(literal(self.path(name)))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table and repartition it across all cores, for expensive per-row work such as JSON parsing."""
        return repartition_small_table(self.read(name))

    def sandbox(self, *table_names: str) -> Warehouse:
        """Create a warehouse in shared scratch space, seeding the given tables from this dataset."""
        warehouse = Warehouse(self.spark, create_scratch_folder(self.spark, "sandbox"))
        for name in table_names:
            warehouse[name].adopt(self.path(name))
        return warehouse
