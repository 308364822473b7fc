"""Corpus table schemas, and the join and column helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, max_by, struct, to_json

from logflow.functions.columns import to_column

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators that compare rows and need a unique key.

    Rows with a null id are dropped because results cannot reference them. Among rows that share an
    id, the one whose JSON representation sorts last is kept. The ids are checked first to avoid
    shuffling full rows when there are no duplicates.
    """
    df = df.withColumn(id_column, col(id_column).cast("bigint")).filter(
        col(id_column).isNotNull()
    )
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    row_struct = struct(*map(named, df.columns))
    return (
        df.groupBy(id_column)
        .agg(max_by(row_struct, to_json(row_struct)).alias("row"))
        .select("row.*")
    )


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8, which Spark allows in strings, with U+FFFD so that UDFs can read the text."""
    return make_valid_utf8(to_column(text).cast("string"))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, cast to the types that UDFs expect."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_utf8().alias("text")
    )


def join_results(
    df: DataFrame, results: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Inner join ``results`` to ``df`` on ``id_column``. Result columns replace input columns of the same name."""
    return df.drop(*(name for name in results.columns if name != id_column)).join(
        results, id_column
    )


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: list[str]
) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing input columns of the same name."""
    temp_name = field_names[0]
    return df.withColumn(temp_name, struct_column).withColumns(
        {name: col(temp_name)[name] for name in field_names}
    )
