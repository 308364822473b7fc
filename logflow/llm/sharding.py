"""Deterministically shuffle a corpus into shards with balanced row counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from logflow.errors import require_positive
from logflow.llm.permutation import permute_index, int_div
from logflow.llm.tables import join_results, deduplicate_by_id
from logflow.operators.ordering import row_index, with_running_aggregates
from logflow.storage.folders import Folder


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each document's ``row_number`` in ``doc_id`` order, and the ``shard`` and ``slot`` derived from it.

    Row numbers are shuffled by a Feistel permutation and then assigned round-robin, so shard row
    counts differ by at most one and slots are contiguous. The result depends only on the ids and the seed:
    texts may be null, empty, duplicated or of any length, and empty input produces empty output. Null and
    duplicate ids are handled as in :func:`~logflow.llm.tables.deduplicate_by_id`. Other columns pass
    through unless their names collide with an output column.
    """
    require_positive(shards=shards)
    documents = deduplicate_by_id(documents)
    doc_ids = documents.select("doc_id")
    indexed_ids = with_running_aggregates(
        doc_ids, order=["doc_id"], row_number=row_index()
    )
    return join_results(
        documents,
        indexed_ids.withColumns(
            get_shard_position(col("row_number"), doc_ids.count(), shards, seed)
        ),
    )


def get_shard_position(
    row_number: Column, num_rows: int, shards: int, seed: int = 0
) -> dict[str, Column]:
    """Return the ``shard`` and ``slot`` for a row number, which lets readers locate any row without an index."""
    permuted_index = permute_index(
        row_number, lit(num_rows).cast("bigint"), lit(seed).cast("bigint")
    )
    return {
        "shard": (permuted_index % shards).cast("int"),
        "slot": int_div(permuted_index, shards),
    }


def write_shards(df: DataFrame, output_path: str, rows_per_part: int = 100_000) -> None:
    """Write rows with a ``shard`` and ``slot`` to ``shard=S/part=P`` Parquet partitions, each sorted by slot.

    The parts of a shard can be written by separate tasks. A rerun overwrites the output.
    """
    require_positive(rows_per_part=rows_per_part)
    partitioned = df.withColumn(
        "part", int_div(col("slot"), rows_per_part)
    ).repartition("shard", "part")
    writer = partitioned.sortWithinPartitions(
        "shard", "part", "slot"
    ).write.partitionBy("shard", "part")
    Folder(df.sparkSession, output_path).replace(writer.parquet)
