"""Sending topic records so that every partition gets them in arrival order.

Tasks run side by side, so order can be kept only within one. The records of each partition are
therefore cut into slices of bounded size, and the slices are sent one after another. Within a slice,
all partitions are served at once.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from logflow.errors import require_positive
from logflow.operators.ordering import row_index, with_running_aggregates
from logflow.storage.workspace import materialize

MAX_SLICE_RECORDS = 1_000_000
CHANNEL_COLUMNS = ["topic", "partition_no"]


def iter_slices(
    records: DataFrame, slice_records: int = MAX_SLICE_RECORDS
) -> Iterator[DataFrame]:
    """Successive parts of the records. Each has at most so many of a partition, all in one task and in order."""
    require_positive(slice_records=slice_records)
    sliced = with_running_aggregates(
        records, CHANNEL_COLUMNS, turn=row_index()
    ).withColumn("slice", expr(f"turn div {slice_records:d}"))
    count = Observation()
    spool = materialize(
        sliced.observe(count, (F.max("slice") + 1).alias("slices")), by=["slice"]
    )
    for number in range(count.get["slices"] or 0):
        due = spool.filter(col("slice") == number)
        yield due.repartition(*CHANNEL_COLUMNS).sortWithinPartitions(
            *CHANNEL_COLUMNS, "turn"
        ).select(records.columns)
