"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logflow.llm.tables import SCHEMAS
from logflow.llm.words import WORD_PATTERN
from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    " Two  WORDS\n",
    "naïve Été e\u0301 日本語 \U0001f600\U0001f600 İßΣ",
    "no\xa0break\xa0  wide\u3000 \u2003\tspaces\u2028 next\u0085 \x1c line\x0bfeed\x0cend\x00nul",
    "It's they'll 'S 12345 3.14 <|endoftext|> a  <|endoftext|><|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "x" * 5000 + " " + "x" * 4999 + "y",
    "\n\nblank\n\n\nlines\r\n\r\n  ",
]

# Names that the operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "n_words removed spans size count row node root fingerprint tree component_id shard slot epoch row_number lot"
    " length start ids score grade severity n_tokens label group_rows others content _share _block a.b `quoted`"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: list[dict | str | None]) -> DataFrame:
    """Create a documents DataFrame from texts or partial rows; ``doc_id`` defaults to the zero-based row index."""
    rows_with_ids = [
        {"doc_id": doc_id, **(row if isinstance(row, dict) else {"text": row})}
        for doc_id, row in enumerate(rows)
    ]
    return create_df(spark, SCHEMAS["documents"], rows_with_ids)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with an all-null row, a null ID, a duplicate row, an ID with two texts and conflicting columns."""
    rows = [
        {"doc_id": None},
        {"doc_id": None, "text": "no id"},
        {"doc_id": 1, "text": generate_text(1, 30), "source": "a"},
        {"doc_id": 1, "text": generate_text(1, 30), "source": "a"},
        {"doc_id": 2, "text": "first"},
        {"doc_id": 2, "text": "second text"},
        {"doc_id": 3},
    ]
    return with_conflicting_columns(documents(spark, rows))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
