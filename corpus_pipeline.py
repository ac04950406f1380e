"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns, including extra columns of any name.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlife.llm import decontamination, mixing, queries, secrets
from fleetlife.llm.jaccard_join import JaccardJoin
from fleetlife.llm.tables import read_corpus_table
from fleetlife.runtime import resolve_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop those it classifies as toxic.

    Null and empty texts are scored as having no words, and duplicate rows get the same result.
    Nothing is dropped unless the labels contain both classes.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return queries.train_toxicity_model(docs, labels).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts with no words, rows with a null id, and all rows sharing the retained id are always kept.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, and null texts stay null."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with `position`, `epoch` and words `taken`.

    Existing columns with those names are overwritten. Duplicate rows count as one document, a null
    source is treated as a separate source, and texts with no words are excluded.
    """
    return mixing.build_mixed_documents(docs, queries.build_training_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the training mix.

    Each stage is written as Parquet under `output` (default: a new subdirectory of the shared
    directory) and read back by the next stage. Fails if a stage's output already exists. Documents
    with no words are never near-duplicates or contaminated, and are excluded from the mix.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{output_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
