"""Adding columns computed in Python to a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from envpanel.session import ship_package

#: Rows sent to a Python worker at once: a batch of very long texts must fit beside the worker's own tables.
BATCH_ROWS = 1000

BatchFunction = Callable[[pa.RecordBatch], Sequence[pa.Array]]


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers and bound their batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def add_columns(
    df: DataFrame, new: dict[str, str], start: Callable[[], BatchFunction], drop: Sequence[str] = ()
) -> DataFrame:
    """Add the columns ``new`` (name to Spark type) that Python computes from each batch.

    ``start`` runs once per task and returns the function from a batch to the
    new columns' arrays. A column of the same name is replaced; the columns in
    ``drop`` reach the function but not the result.
    """
    prepare_workers(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name not in new and f.name not in drop]
    added = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in new.items()]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            if batch.num_rows:
                arrays = [batch.column(n) for n in names] + list(compute(batch))
                yield pa.RecordBatch.from_arrays(arrays, names + list(new))
                del arrays
        # The worker waits for other tasks, and its free memory would be missing elsewhere.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, T.StructType(kept + added))


def gather(starts, lengths, picked):
    """Positions of the items of ragged rows ``picked`` of a table given by ``starts`` and ``lengths``."""
    import numpy as np

    n = lengths[picked]
    before = np.cumsum(n) - n
    return np.repeat(starts[picked] - before, n) + np.arange(int(n.sum()))
