"""Shared classifier utilities: training data sampling and model persistence."""

import json
from dataclasses import asdict
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from logflow.errors import require_positive
from logflow.llm.tables import select_texts
from logflow.storage.folders import Folder
from logflow.storage.workspace import materialize

MAX_EXAMPLES = 20_000


class JsonModelMixin:
    """Saves and loads a dataclass of arrays and numbers as JSON on any file system accessible to Spark."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, which must not already exist."""
        Folder(spark, path).write_text(
            json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        fields = json.loads(Folder(spark, path).read_text())
        return cls(
            *(
                np.array(v, None if v else np.int64) if isinstance(v, list) else v
                for v in fields.values()
            )
        )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return a materialized sample of up to ``max_examples`` documents: ``text``, ``label`` and a sampling hash, ``lot``.

    Selects the ids with the smallest hashes, so the sample is deterministic. Null ids and null or negative
    labels are ignored. Identical texts are deduplicated, keeping the highest label, so that heavily duplicated
    texts are not overweighted. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    require_positive(max_examples=max_examples)
    texts = select_texts(documents)
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label >= 0")
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot", "doc_id")
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").fillna({"text": ""})
    return materialize(
        examples.groupBy("text").agg(
            F.max("label").alias("label"), F.min("lot").alias("lot")
        )
    )
