"""SQL access to the warehouse through temporary views or a catalog database of six core tables."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake import schemas
from lendlake.jobs.privacy import read_as
from lendlake.operators.cards.changes import get_pending_changes
from lendlake.operators.cards.raw import to_typed_records
from lendlake.operators.credit.customers import with_customer
from lendlake.operators.privacy import build_analyst_view, build_auditor_view
from lendlake.operators.records import with_json
from lendlake.sources.filesystem import FileSystem
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.warehouse import Warehouse

TABLES = {
    "credit_strict": schemas.CREDIT_SCHEMA,
    "credit_lenient": schemas.CREDIT_SCHEMA,
    "staging": schemas.QUERYABLE_STAGING_SCHEMA,
    "analytical": schemas.TRANSACTIONS_SCHEMA,
    "dq_metrics": schemas.METRICS_SCHEMA,
    "pii_classification": schemas.PII_CLASSIFICATION_SCHEMA,
}


def register_views(warehouse: Warehouse, role: str | None = None) -> None:
    """Register each table's current snapshot as a temporary view of the same name, with masking policies applied.

    Staging also gets a ``raw`` variant column and the views ``typed_cards`` and ``pending_changes``. The
    analytical table also gets the views ``analyst_transactions`` and ``auditor_transactions``.
    """
    views = {name: read_as(warehouse, name, role) for name in warehouse.table_names()}
    if "card_staging" in views:
        staging_df = views["card_staging"]
        views["card_staging"] = with_json(staging_df, "raw", F.col("raw_json"))
        views["typed_cards"] = to_typed_records(staging_df)
        views["pending_changes"] = get_pending_changes(
            staging_df, warehouse["consumed_files"].read()
        )
    if "card_transactions" in views:
        unmasked_df = warehouse["card_transactions"].read()
        views |= {
            "analyst_transactions": build_analyst_view(unmasked_df, role),
            "auditor_transactions": build_auditor_view(unmasked_df),
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(
    warehouse: Warehouse,
    statement: str,
    role: str | None = None,
    into: str | None = None,
) -> DataFrame:
    """Run Spark SQL on the warehouse's tables and views as ``role``, optionally saving the result to table ``into``."""
    register_views(warehouse, role)
    result_df = warehouse.spark.sql(statement)
    return warehouse.publish(into, result_df) if into else result_df


def create_tables(
    warehouse: Warehouse,
    location: str,
    database: str = "lendlake",
    credit_table: str = "credit_lenient",
    role: str | None = None,
) -> DataFrame:
    """Create or replace the six tables under ``location`` from warehouse data, and return their row and column counts.

    JSON strings become queryable variants, and ``credit_lenient`` is loaded from ``credit_table``. The database is a
    snapshot of the data visible to ``role``; rerun this job to publish newer rows. The tables are external and each
    run writes to a new directory, so no files are deleted.
    """
    spark = warehouse.spark
    contents = _get_table_contents(warehouse, credit_table, role)
    fs = FileSystem(spark, location)
    location = fs.qualified(location)
    quoted_database = "`" + database.replace("`", "``") + "`"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_database} LOCATION :location",
        args={"location": location},
    )
    table_stats = []
    for name, schema in TABLES.items():
        qualified_name = f"{quoted_database}.{name}"
        table_path = f"{location}/{name}/{uuid.uuid4().hex}"
        exists = spark.catalog.tableExists(qualified_name)
        if exists and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table, so replacing it would delete its data"
            )
        if name in contents:
            contents[name].to(schema).write.parquet(table_path)
        else:
            fs.make_folder(table_path)
        if exists:
            spark.sql(f"DROP TABLE {qualified_name}")
        table_df = spark.catalog.createTable(
            qualified_name, table_path, "parquet", schema
        )
        column_count = F.lit(len(table_df.columns)).alias("column_count")
        table_stats.append(
            table_df.agg(
                F.lit(name).alias("table_name"),
                column_count,
                F.count("*").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, table_stats)


def _get_table_contents(
    warehouse: Warehouse, credit_table: str, role: str | None
) -> dict[str, DataFrame]:
    """Return a DataFrame for each catalog table whose source table exists in the warehouse."""
    source_overrides = {
        "credit_lenient": credit_table,
        "staging": "card_staging",
        "analytical": "card_transactions",
    }
    sources = {name: source_overrides.get(name, name) for name in TABLES}
    contents = {
        name: read_as(warehouse, source, role)
        for name, source in sources.items()
        if warehouse[source].exists()
    }
    if "credit_lenient" in contents:
        contents["credit_lenient"] = with_customer(
            repartition_small_table(contents["credit_lenient"])
        )
    if "staging" in contents:
        contents["staging"] = with_json(
            repartition_small_table(contents["staging"]), "raw", F.col("raw_json")
        )
    return contents
