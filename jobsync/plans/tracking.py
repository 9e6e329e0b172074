"""What changed between landings, and what has to be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.functions.dates import parse_instant
from jobsync.operators.ordering import global_index
from jobsync.sinks import append, stage, stage_counted
from jobsync.sources import board as brd
from jobsync.sources import walk
from jobsync.sources.tables import read_table

PLACE = ["job_id", "stage", "section"]
REASONS = ["never fetched", "failed", "changed"]


def board_movements(spark: SparkSession, root: str) -> DataFrame:
    """The places on the status board that jobs entered and left between each landed board and the next."""
    boards = stage(brd.parsed_boards(read_table(spark, root, "landed_pages")), "boards")
    numbered = stage(global_index(boards.select("landed_at").distinct(), [F.col("landed_at")], "n"), "board_numbers")
    places = brd.board_members(boards).filter("job_id IS NOT NULL").select("landed_at", *PLACE).distinct().join(numbered, "landed_at")
    # Every place is counted for its own board and as the past of the next one.
    at = lambda n, now: F.struct(n.alias("n"), F.lit(now).alias("now"))
    seen = places.select(F.explode(F.array(at(F.col("n"), True), at(F.col("n") + 1, False))).alias("at"), *PLACE)
    return (seen.groupBy("at.n", *PLACE).agg(F.bool_or("at.now").alias("now"), F.bool_or(~F.col("at.now")).alias("before"))
            .filter((F.col("now") != F.col("before")) & (F.col("n") > 1)).join(numbered, "n")
            .select("landed_at", *PLACE, F.when(F.col("now"), "entered").otherwise("left").alias("change")))


def plan_fetches(updates: DataFrame, listed: DataFrame, details: DataFrame) -> DataFrame:
    """Every job of the change feed or of ``listed`` (``job_id``) whose detail is missing or out of date, and why."""
    changes = updates.groupBy("job_id").agg(F.max(parse_instant("date_last_modified")).alias("last_change"))
    known = listed.select("job_id").distinct().join(changes, "job_id", "full")
    # A fetch may have asked for the system key or for the job number; the detail names the system key.
    key = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value"))
    names = known.select("job_id", key("id", "job_id").alias("key")).unionByName(
        updates.filter("internal_id IS NOT NULL").select("job_id", key("number", "internal_id").alias("key")).distinct())
    success = (F.col("result") == "success") & F.col("job").isNotNull()
    keys = F.array_distinct(F.array(key("id", "requested_id"), key("id", "job.id"), key("number", "requested_id")))
    fetches = (details.select(F.explode(keys).alias("key"), F.when(success, F.col("fetched_at")).alias("success"))
               .filter("key.value IS NOT NULL").groupBy("key").agg(F.max("success").alias("success")))
    fetched = names.join(fetches, "key").groupBy("job_id").agg(F.max("success").alias("last_success"), F.lit(True).alias("fetched"))
    reason = (F.when(F.col("fetched").isNull(), "never fetched").when(F.col("last_success").isNull(), "failed")
              .when(F.col("last_change") > F.col("last_success"), "changed"))
    return (known.join(fetched, "job_id", "left").select("job_id", reason.alias("reason"), "last_success", "last_change")
            .filter("reason IS NOT NULL"))


def plan_detail_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every known job whose detail has to be fetched.  The number of jobs for each reason is added to ``fetch_plans``."""
    listed = walk.harvest(read_table(spark, root, "landed_pages"), "job_ids")
    plan = plan_fetches(read_table(spark, root, "job_updates"), listed, read_table(spark, root, "job_details"))
    plan, counts = stage_counted(plan, "detail_fetches", "reason", REASONS)
    append(spark.createDataFrame(list(counts.items()), "reason string, jobs long").withColumn("at", F.current_timestamp()), "fetch_plans")
    return plan
