"""Input tables for this package. Each is a Parquet file or directory named `{table}.parquet`."""

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    # The training corpus.
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    # Test items that must not leak into training.
    "benchmark": ["item_id", "text"],
    # Toxicity labels for a subset of the documents; `toxic` is 0 or 1.
    "labels": ["doc_id", "toxic"],
    # Raw web pages.
    "pages": ["page_id", "url", "html"],
    # Embedding vectors with their class labels.
    "embeddings": ["vec_id", "embedding", "label"],
    # Chat conversation turns.
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read an input table and select the columns listed in `TABLE_COLUMNS`."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet").select(
        *TABLE_COLUMNS[table_name]
    )
