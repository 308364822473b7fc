"""Parse raw process listings: a header line followed by one line per running process."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    count,
    flatten,
    format_string,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from logflow.functions.fields import pairs_to_json, pair
from logflow.functions.numbers import parse_digits
from logflow.functions.text import lines, null_to_empty
from logflow.operators.ordering import top_per_key
from logflow.storage.workspace import materialize

# The columns of a listing. The last one extends to the end of the line.
PROCESS_COLUMNS = ("pid", "cpu", "rss", "vsize", "cmd")


def parse_table_rows(
    listings: DataFrame, column_names: Sequence[str], text_column: str = "listing"
) -> DataFrame:
    """Parse a whitespace-delimited table into rows with ``line_no`` and the named string columns.

    The header (line 1) and lines with too few cells are skipped. Supports streaming DataFrames.
    """
    passthrough_columns = [name for name in listings.columns if name != text_column]
    return (
        listings.select(
            *passthrough_columns,
            posexplode(split(text_column, "\n")).alias("_pos", "_line"),
        )
        .filter((col("_pos") > 0) & _is_complete(col("_line"), len(column_names)))
        .withColumn("_cells", _split_cells(col("_line"), len(column_names)))
        .select(
            *passthrough_columns,
            (col("_pos") + 1).alias("line_no"),
            *(get("_cells", i).alias(name) for i, name in enumerate(column_names)),
        )
    )


def parse_processes(listings: DataFrame) -> DataFrame:
    """Deduplicate listings and return one typed row per process. Unparseable numbers become null."""
    cpu = col("cpu")
    return parse_table_rows(
        listings.dropDuplicates(["sample_id"]), PROCESS_COLUMNS
    ).withColumns(
        {
            "cpu": when(
                cpu.rlike(r"\A[0-9]{1,12}(\.[0-9]+)?\z"), cpu.try_cast("double")
            ),
            **{name: parse_digits(name, 12) for name in ("pid", "rss", "vsize")},
        }
    )


def to_listing_records(listings: DataFrame) -> DataFrame:
    """Return one record per listing, with ``pairs`` named ``<line>.<column>`` and serialized in ``json``.

    A listing that is null or has a line with too few cells is rejected entirely and gets an
    ``error_text`` instead. Listings are deduplicated by ``sample_id``.
    """
    num_columns = len(PROCESS_COLUMNS)

    def build_line_pairs(cells: Column, index: Column) -> Column:
        line_no = (index + 2).cast("string")
        return array(
            *(
                pair(concat(line_no, lit(f".{name}")), cells[i])
                for i, name in enumerate(PROCESS_COLUMNS)
            )
        )

    first_incomplete_pos = array_position(
        transform("_body", lambda line: _is_complete(line, num_columns)), False
    )
    error_text = when(col("listing").isNull(), "no listing").when(
        first_incomplete_pos > 0,
        format_string(
            f"line %d has fewer than {num_columns} columns", first_incomplete_pos + 1
        ),
    )
    pairs = flatten(
        transform(
            transform("_body", lambda line: _split_cells(line, num_columns)),
            build_line_pairs,
        )
    )
    return (
        listings.dropDuplicates(["sample_id"])
        .withColumn("_lines", lines("listing"))
        .withColumn("_body", F.slice("_lines", 2, array_size("_lines")))
        .withColumn("error_text", error_text)
        .withColumn("pairs", when(col("error_text").isNull(), pairs))
        .select(
            "sample_id",
            "polled",
            "host",
            "pairs",
            pairs_to_json("pairs").alias("json"),
            "error_text",
        )
    )


def top_memory_users(listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` commands per host and day, ranked by the peak total RSS of their processes."""
    # Deduplication already partitions by sample_id, so aggregating within a listing needs no shuffle.
    listing_usage = (
        parse_processes(listings)
        .groupBy(
            "sample_id",
            null_to_empty("host").alias("host"),
            col("polled").cast("date").alias("day"),
            regexp_extract("cmd", r"\S+", 0).alias("command"),
        )
        .agg(F.sum("rss").alias("rss"), count("rss").alias("processes"))
        .filter(col("processes") > 0)
    )
    daily_peaks = listing_usage.groupBy("host", "day", "command").agg(
        F.max("rss").alias("peak_rss"),
        F.max("processes").alias("peak_processes"),
        count("*").alias("samples"),
    )
    ranked_df = top_per_key(
        materialize(daily_peaks), ["host", "day"], [-col("peak_rss"), "command"], top_n
    )
    return ranked_df.select(
        "host", "day", "place", "command", "peak_rss", "peak_processes", "samples"
    )


def _is_complete(line: Column, num_columns: int) -> Column:
    return line.rlike(rf"\A\s*+(?:\S++\s++){{{num_columns - 1}}}\S")


def _split_cells(line: Column, num_columns: int) -> Column:
    return split(regexp_replace(line, r"\A\s+", ""), r"\s+", num_columns)
