"""Audits and reports over the keyed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobsync.functions.keys import number_value
from jobsync.functions.text import is_blank


def _filled(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, StringType):
        return c.isNotNull() & ~is_blank(c)
    return c.isNotNull()


def duplicate_keys(df: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Keys (blank ones ignored, compared as stored) held by more than one row."""
    return (df.filter(~is_blank(F.col(key))).groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1))


def field_coverage(df: DataFrame, skip: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Per column: rows where it is set (text: not blank) and their percentage."""
    cols = [c for c in df.columns if c not in skip]
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(_filled(df, c)).alias(f"f{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"f{i}").alias("filled")) for i, c in enumerate(cols)
    ])).alias("s"))
    return stacked.select("s.column", F.col("s.filled").cast("bigint").alias("filled"),
                          F.when(F.col("_n") > 0, F.col("s.filled") * 100.0 / F.col("_n")).alias("pct"))


def check_columns(df: DataFrame, required: list[str], key_candidates: list[str]) -> DataFrame:
    """Per required column: present, filled rows (null when absent), and the key column used."""
    names = df.columns
    key = next((k for k in key_candidates if k in names), None)
    if key is None:
        low = {n.lower(): n for n in reversed(names)}
        key = next((low[k.lower()] for k in key_candidates if k.lower() in low), None)
    present = [c for c in required if c in names]
    counts = df.agg(F.lit(0).alias("_z"), *[F.count_if(_filled(df, c)).alias(f"f{i}") for i, c in enumerate(present)])
    rows = []
    for c in required:
        filled = F.col(f"f{present.index(c)}").cast("bigint") if c in present else F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(c).alias("column"), F.lit(c in names).alias("present"),
                             filled.alias("filled_rows"), F.lit(key).cast("string").alias("key_column")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def incomplete_rows(df: DataFrame, required: list[str], key: str = "job") -> DataFrame:
    """Rows lacking any required column, with the names of the missing ones in order."""
    missing = F.filter(F.array(*[F.when(is_blank(F.col(c)), F.lit(c)) for c in required]),
                       lambda x: x.isNotNull())
    return (df.select("record_id", key, missing.alias("missing"))
            .filter(F.size("missing") > 0))


def key_usability(df: DataFrame, table_name: str, key: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), "record_id",
                     (~is_blank(F.col(key))).alias("usable"))


def find_in_any_column(df: DataFrame, value: str, order: str = "record_id") -> DataFrame:
    """The first row (lowest ``order``) in which any text column equals the value."""
    strs = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    hit = F.lit(False)
    for c in strs:
        hit = hit | F.coalesce(F.col(c) == F.lit(value), F.lit(False))
    return df.filter(hit).orderBy(order).limit(1)


def highest_numbers(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The k rows with the highest job number compared as integers, ties by record_id."""
    top = (df.select("record_id", key, number_value(F.col(key)).alias("number"))
           .orderBy(F.col("number").desc(), F.col("record_id")).limit(k))
    w = Window.orderBy(F.col("number").desc(), F.col("record_id"))
    # The window sees at most k rows: the top-k is taken first.
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def rows_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: its record_ids ascending, their count and the value of its highest record_id
    where the value is non-empty."""
    return (df.filter(~is_blank(F.col(key))).groupBy(key).agg(
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
        F.count(F.lit(1)).alias("rows"),
        F.max_by(F.col(value), F.when(F.col(value).isNotNull() & (F.col(value) != ""), F.col("record_id")))
        .alias(f"last_{value}"),
    ))


def outstanding_by_customer(invoices: DataFrame) -> DataFrame:
    """Invoiced, paid and outstanding totals per customer; one row per invoice number counts."""
    firsts = (invoices.filter(~is_blank(F.col("invoice_number"))).groupBy("invoice_number")
              .agg(F.min_by(F.struct("customer", "total", "amount_paid", "done"), F.col("record_id")).alias("i"))
              .select("i.*"))
    cust = F.regexp_replace(F.coalesce(F.col("customer"), F.lit("")), r"^\s+|\s+$", "")
    money = "decimal(38,2)"
    t = F.coalesce(F.col("total"), F.lit(0)).cast(money)
    p = F.coalesce(F.col("amount_paid"), F.lit(0)).cast(money)
    return (firsts.select(F.when(cust == "", F.lit("Unknown Customer")).otherwise(cust).alias("customer"),
                          t.alias("t"), p.alias("p"), F.coalesce(F.col("done"), F.lit(False)).alias("done"))
            .groupBy("customer").agg(
                F.count(F.lit(1)).alias("invoices"),
                F.sum("t").cast(money).alias("total"),
                F.sum("p").cast(money).alias("paid"),
                F.coalesce(F.sum(F.when(~F.col("done"), F.col("t") - F.col("p"))), F.lit(0)).cast(money)
                .alias("outstanding")))


def run_summary(steps: DataFrame) -> DataFrame:
    """Per run: success of every step, jobs and invoices handled, errors, elapsed seconds."""
    s = steps.dropDuplicates(["run_id", "name"])
    return s.groupBy("run_id").agg(
        F.bool_and(F.coalesce(F.col("success"), F.lit(False))).alias("success"),
        F.coalesce(F.sum(F.when(F.col("name").isin("active_jobs", "pipeline_jobs"), F.col("total"))), F.lit(0))
        .cast("bigint").alias("jobs"),
        F.coalesce(F.sum(F.when(F.col("name") == "invoices", F.col("total"))), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("errors"),
        F.when(F.count_if(F.col("end_time").isNull()) == 0,
               F.floor((F.unix_micros(F.max("end_time")) - F.unix_micros(F.min("start_time"))) / 1_000_000))
        .cast("bigint").alias("elapsed_seconds"),
    )
