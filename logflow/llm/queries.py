"""Predefined queries over a corpus directory. Each runs one operator on a full table and returns per-row summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
)

from logflow.functions.text import null_to_empty
from logflow.llm.embeddings import group_similar_vectors
from logflow.llm.mixing import mix_sources
from logflow.llm.packing import pack_documents
from logflow.llm.quality import score_quality, train_quality
from logflow.llm.sharding import assign_shards
from logflow.llm.simhash import group_near_duplicates
from logflow.llm.substrings import remove_duplicate_substrings
from logflow.llm.tables import read_corpus
from logflow.llm.token_counts import count_tokens
from logflow.llm.tokenization import get_tokenizer_path
from logflow.llm.toxicity import score_severity, train_severity

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_SCORE_THRESHOLD = 0.3


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 20-word passages and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(null_to_empty(normalized_text), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows
),
judged AS (SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    documents = read_corpus(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of each document's size, checksum and position in 16 shuffled shards balanced by row count."""
    text_bytes = null_to_empty("text").cast("binary")
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(manifest, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity from 0 (clean) to 3, and whether it is flagged as ``toxic``."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = score_severity(
        documents, train_severity(documents, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", (col("grade") > 0).alias("toxic"), "severity", "grade", "p_toxic"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard positions in a mix with source weights 5, 2, 1, ..."""
    mix = mix_sources(
        read_corpus(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        share=1.0,
        max_epochs=3,
    )
    positions = mix.draws.groupBy("doc_id").agg(
        sort_array(collect_list(struct("shard", "slot"))).alias("places")
    )
    sizes_with_positions = mix.sizes.join(positions, "doc_id", "left").withColumn(
        "places", coalesce("places", array())
    )
    return sizes_with_positions.select(
        *mix.sizes.columns, (col("size") * size("places")).alias("taken"), "places"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER),
    )
    n_bytes = octet_length(null_to_empty("text")).cast("bigint")
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95, its group, and whether it is the representative."""
    groups = group_similar_vectors(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.95
    )
    return groups.withColumn("kept", col("vec_id") == col("component_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the labels of the 20% ``held_out`` split."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
