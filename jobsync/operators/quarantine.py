"""Applying a caller's per-row function with failures isolated to their row.

``map_with_quarantine`` runs the function over Arrow batches in ``mapInPandas``;
a row whose call raises keeps its key columns and gets the error text instead of
output values, so one bad record never fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

from jobsync.pyship import ship_by_value

ship_by_value(__name__)


def map_with_quarantine(df: DataFrame, fn: Callable[[dict], dict], schema: str | StructType,
                        keep: list[str]) -> DataFrame:
    """``fn`` maps a row (as a dict) to a dict of the ``schema`` fields.  Output:
    the ``keep`` columns, the schema's fields and ``error`` (null on success)."""
    out_type = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    names = [f.name for f in out_type.fields]
    in_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    full = ", ".join([f"{k} {in_types[k]}" for k in keep] + [f"{f.name} {f.dataType.simpleString()}"
                                                              for f in out_type.fields] + ["error string"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for rec in b.to_dict("records"):
                base = [rec.get(k) for k in keep]
                try:
                    res = fn(rec)
                    rows.append(base + [res.get(n) for n in names] + [None])
                except Exception as e:
                    rows.append(base + [None] * len(names) + [f"{type(e).__name__}: {e}"])
            yield pd.DataFrame(rows, columns=keep + names + ["error"])

    return df.mapInPandas(run, full)
