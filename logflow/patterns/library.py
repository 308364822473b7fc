"""The pattern library: ``NAME expression`` definitions loaded from files and parser configuration."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
)

from logflow.functions.columns import create_literal_df
from logflow.sources.tables import collect_settings
from logflow.storage.folders import Folder
from logflow.storage.workspace import materialize

# Matches %{NAME} or %{NAME:field}. Valid in both Python and Java regex syntax.
REFERENCE = r"%\{([A-Za-z0-9_]+)(?::([^}]*))?\}"

_DEFINITION = r"(?s)\A[ \t]*+([^ \t#][^ \t]*+)[ \t]++(.+)"
# Number of extra definitions to fetch with the requested ones, so a typical library needs only one query.
_PREFETCH_SIZE = 1000


def read_pattern_folder(
    spark: SparkSession, folder: str | None, custom: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the lines of every file in ``folder`` in file name order, along with the ``custom`` definitions.

    The result has the schema of the ``pattern_lines`` table. Files are opened individually
    because Spark's readers skip file names that start with ``_`` or ``.``.
    """
    rows = [
        {"origin": "custom", "line_text": " ".join(item)}
        for item in (custom or {}).items()
    ]
    for file in Folder(spark, folder).files() if folder else ():
        lines = re.split(r"\r?\n", file.read_text())
        lines = lines if lines[-1] else lines[:-1]
        rows += [
            {"origin": "directory", "file_name": file.name, "line_text": line}
            for line in lines
        ]
    numbered_rows = [
        {"line_id": line_id, **row} for line_id, row in enumerate(rows, start=1)
    ]
    return create_literal_df(
        spark,
        numbered_rows,
        "line_id:bigint,origin:string,file_name:string,line_text:string",
    )


def select_effective_definitions(pattern_lines: DataFrame) -> DataFrame:
    """Deduplicate definitions by name, preferring custom definitions and then the latest line."""
    definitions = pattern_lines.filter(col("line_text").rlike(_DEFINITION)).select(
        regexp_extract("line_text", _DEFINITION, 1).alias("name"),
        regexp_extract("line_text", _DEFINITION, 2).alias("expression"),
        "origin",
        "line_id",
    )
    effective = max_by(
        struct("expression", "origin", "line_id"),
        struct(col("origin") == "custom", "line_id"),
    )
    return (
        definitions.groupBy("name")
        .agg(effective.alias("winner"), F.count("*").alias("definitions"))
        .select("name", "winner.*", "definitions")
    )


def load_library(pattern_lines: DataFrame) -> dict[str, str]:
    """Load the effective expression for every pattern name."""
    definitions = select_effective_definitions(pattern_lines).select(
        "name", "expression"
    )
    return dict(collect_settings(definitions, "pattern definitions"))


def load_reachable_definitions(
    pattern_lines: DataFrame, patterns: Iterable[str]
) -> dict[str, str]:
    """Load the effective expressions that ``patterns`` reference transitively. Supports libraries of any size."""
    definitions = select_effective_definitions(pattern_lines).select(
        "name", "expression"
    )
    cache, visited, is_fully_cached = {}, {}, False
    while (
        pending := {
            match[0] for pattern in patterns for match in re.findall(REFERENCE, pattern)
        }
        - visited.keys()
    ):
        if not is_fully_cached and not pending <= cache.keys():
            limit = len(pending) + _PREFETCH_SIZE
            rows = (
                definitions.orderBy(~col("name").isin(pending)).limit(limit).collect()
            )
            cache, is_fully_cached = cache | dict(rows), len(rows) < limit
        visited |= {name: cache.get(name) for name in pending}
        patterns = [cache[name] for name in pending & cache.keys()]
    return {
        name: expression
        for name, expression in visited.items()
        if expression is not None
    }


def expand_library(definitions: DataFrame) -> DataFrame:
    """Expand the references in every definition, setting ``is_resolved`` to false where that fails.

    Each iteration resolves the names whose references were all resolved by the previous one. Names
    still unresolved at the fixed point depend on an undefined name or a cycle.
    """
    texts = split("expression", REFERENCE)
    targets = regexp_extract_all("expression", lit(REFERENCE), 1)
    indexed_segment = posexplode(
        arrays_zip(texts.alias("text"), targets.alias("target"))
    )
    segments = materialize(
        definitions.select("name", indexed_segment).select("name", "pos", "col.*")
    )

    first_segments = segments.filter(col("pos") == 0)
    leaf_patterns = first_segments.filter(col("target").isNull())
    resolved = leaf_patterns.select(
        "name", lit(0).alias("depth"), col("text").alias("expanded")
    )
    prev_count = None
    count = 0
    while count != prev_count:
        observation = Observation()
        resolved = materialize(
            _find_resolvable_names(segments, resolved).observe(
                observation, F.count("*").alias("names")
            )
        )
        prev_count = count
        count = observation.get["names"]
    all_names = first_segments.select("name").join(resolved, "name", "left")
    return all_names.select(
        "name", col("depth").isNotNull().alias("is_resolved"), "depth", "expanded"
    )


def _find_resolvable_names(segments: DataFrame, resolved: DataFrame) -> DataFrame:
    """Expand the names whose references are all in ``resolved``. A segment is text plus the next reference, if any."""
    expanded_segment = concat_ws(
        "", "text", concat(lit("(?:"), "expanded", lit(")"))
    ).alias("text")
    return (
        segments.join(resolved.withColumnRenamed("name", "target"), "target", "left")
        .groupBy("name")
        .agg(
            coalesce(F.max("depth") + 1, lit(0)).alias("depth"),
            array_join(
                sort_array(collect_list(struct("pos", expanded_segment)))["text"], ""
            ).alias("expanded"),
            (F.count("target") == F.count("expanded")).alias("is_complete"),
        )
        .filter("is_complete")
        .drop("is_complete")
    )
