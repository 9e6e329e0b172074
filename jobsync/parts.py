"""Tables that grow without being written anew.

Appending: a growing table is a list of folders, the given table and one for each append.  An append
writes its rows only, with record ids after the last one taken, and then adds a commit row that names
all folders and the last id.  An append that stops before its commit leaves a folder that nothing
names.  A commit row is one file, which appears whole or not at all.  Appends to one name must
follow each other.

Changing: changed rows are kept beside the table and put in place of the old ones on reading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsync.operators.merge import RID
from jobsync.operators.ordering import global_index
from jobsync.sinks import append, new_version_name, warehouse

COMMIT = "number long, folders array<string>, last_id long"


@dataclass(frozen=True)
class Parts:
    """The folders of a growing table after a number of appends, and the largest record id taken."""

    number: int
    folders: list[str]
    last_id: int


def last_parts(spark: SparkSession, name: str) -> Parts | None:
    try:
        row = spark.read.schema(COMMIT).parquet(f"{warehouse(spark)}/grown/{name}/commits").orderBy(F.desc("number")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return Parts(**row.asDict()) if row else None


def read_parts(spark: SparkSession, name: str) -> DataFrame:
    """The whole growing table; columns that appended rows lack are null there."""
    parts = last_parts(spark, name)
    if parts is None:
        raise ValueError(f"nothing was appended to {name!r}")
    return spark.read.schema(spark.read.parquet(parts.folders[0]).schema).parquet(*parts.folders)


def add_rows(rows: DataFrame, order: list[Column], name: str, given: str) -> Parts:
    """Appends rows to the growing table ``name``, which starts as the table stored at ``given``."""
    spark = rows.sparkSession
    before = last_parts(spark, name)
    if before is None:
        top = spark.read.parquet(given).agg(F.max(RID)).first()[0]
        before = Parts(0, [given], top or 0)
    types = {f.name: f.dataType for f in spark.read.parquet(before.folders[0]).schema}
    folder = f"{warehouse(spark)}/grown/{name}/{new_version_name()}"
    (global_index(rows, order, "_at").withColumn(RID, F.col("_at") + before.last_id)
     .select(*[F.col(c).cast(types[c]).alias(c) for c in (RID, *rows.columns)]).write.parquet(folder))
    last = spark.read.parquet(folder).agg(F.max(RID)).first()[0]
    after = Parts(before.number + 1, [*before.folders, folder], last or before.last_id)
    append(spark.createDataFrame([(after.number, after.folders, after.last_id)], COMMIT).coalesce(1), f"grown/{name}/commits")
    return after


def with_changes(table: DataFrame, changes: DataFrame, row: str, version: str) -> DataFrame:
    """``table`` with the newest changed row of each record id in place of its own.  ``changes`` holds
    whole rows as the struct ``row`` and when they were written as ``version``."""
    newest = (changes.filter(F.col(row).isNotNull()).groupBy(F.col(f"{row}.{RID}").alias("_id"))
              .agg(F.max_by(row, version).alias("_new")))
    joined = table.join(newest.hint("merge"), F.col(RID) == F.col("_id"), "left")
    return joined.select(*[F.when(F.col("_id").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in table.columns])
