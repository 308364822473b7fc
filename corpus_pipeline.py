"""Convert raw documents to packed training sequences in five stages, materializing each stage's output.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All but the last preserve their input columns. Handling of null or empty text, null or duplicate
IDs, and extra columns is defined by each stage's operator.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from logflow import get_session
from logflow.llm.mixing import mix_sources
from logflow.llm.packing import HarmonicPackingSettings, build_sequences, pack_documents
from logflow.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from logflow.llm.simhash import drop_near_duplicates
from logflow.llm.substrings import remove_duplicate_substrings
from logflow.llm.tables import named, read_corpus
from logflow.llm.tokenization import get_tokenizer_path
from logflow.llm.toxicity import drop_toxic, train_severity
from logflow.sinks.files import output_folder, write_table
from logflow.storage.workspace import materialize, release_shuffles, temporary_tables


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop documents it classifies as toxic."""
    model = train_severity(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest ID in each connected component (Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3).select(
        *map(named, docs.columns)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, keeping the first occurrence, and recompute ``n_chars``."""
    nested_df = docs.select(
        "doc_id", "text", struct(*map(named, docs.drop("text").columns)).alias("others")
    )
    deduped_df = remove_duplicate_substrings(nested_df, window=20).select(
        "others.*", "text"
    )
    return deduped_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *map(named, docs.columns)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times in shuffled shard order."""
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3).in_order()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return chunks of token IDs with their positions in 2048-token sequences."""
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder in which to write the table of sequences"
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the token that fills sequences up (default: 0)",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    with temporary_tables():
        sequences = build_sequences(
            run(spark, args.data_dir), HarmonicPackingSettings.capacity, args.pad_id
        )
        write_table(sequences, output_folder(spark, args.output) / "sequences")


if __name__ == "__main__":
    main()
