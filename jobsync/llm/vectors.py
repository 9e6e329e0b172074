"""What the vector operators share: usable vectors, and one of each set of equal ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsync.pyship import ship_by_value
from jobsync.sinks import stage

ship_by_value(__name__)


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vec`` of the vectors that are neither null nor zero and hold only finite
    numbers; vectors shorter than the longest end in zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = embeddings.select("vec_id", "embedding").filter(finite & F.exists("embedding", lambda x: x != 0))
    shortest, longest = good.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if shortest == longest:
        return good.withColumnRenamed("embedding", "vec")
    kind = good.schema["embedding"].dataType
    zeros = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("embedding")).cast(kind)
    return good.select("vec_id", F.concat("embedding", zeros).alias("vec"))


def classes(vectors: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Equal vectors as one: (``class_id``, the smallest id; ``times``; ``vec``) and, for each
    vector, (``vec_id``, ``class_id``)."""
    one_each = stage(vectors.groupBy("vec").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("times")), name)
    return one_each, stage(vectors.join(one_each, "vec").select("vec_id", "class_id"), name + "_members")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
