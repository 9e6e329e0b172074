"""Reading the stored tables of a sync.

Every table is one Parquet dataset under a root folder, named after the table.
Reads are lazy, so projections and filters applied later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a sync reads: landed responses, fetched details, job cards, quote
# totals, the change feed, the stale keyed tables, saved marks and run reports.
SYNC_TABLES = [
    "landed_pages", "job_details", "job_cards", "quote_totals", "job_updates",
    "target_jobs", "target_invoices", "target_contacts", "sync_state", "run_steps",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
