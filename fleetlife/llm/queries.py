"""Corpus reports. Each applies one operator to a whole table and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fleetlife.llm import decontamination, mixing, secrets, spelling
from fleetlife.llm.embedding_dedup import EmbeddingDeduplicator
from fleetlife.llm.hard_negatives import HardNegativeMiner
from fleetlife.llm.html_extraction import BlockLabeller
from fleetlife.llm.jaccard_join import JaccardJoin
from fleetlife.llm.substring_dedup import remove_repeated_words
from fleetlife.llm.suffix_dedup import remove_repeated_bytes
from fleetlife.llm.tables import read_corpus_table
from fleetlife.llm.toxicity import ToxicityModel, ToxicityTrainer


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% of ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the default toxicity model, excluding held-out labels."""
    return ToxicityTrainer().fit(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    scored = train_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels")
    ).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, folder, "pages")
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document results of removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document results of removing 20-word sequences seen earlier in the corpus."""
    return remove_repeated_words(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return JaccardJoin().components(read_corpus_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        items = transform(findings, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(items, ",")

    docs = read_corpus_table(spark, folder, "documents")
    return secrets.find_secrets(docs, with_names=True).select(
        "doc_id",
        *(
            _count(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secrets.SECRET_PATTERNS
        ),
        sha2(format_findings(filter_by_kind(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_findings(col("secrets")).alias("spans"),
        _count(filter_by_kind(secrets.NOVEL_KIND)).alias("n_novel"),
    )


def build_training_mix(docs: DataFrame) -> mixing.MixResult:
    """Build the default mix: cyclic weights 3, 1, 2, a 1.5x corpus budget, at most two epochs."""
    doc_sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(doc_sizes, [3, 1, 2])
    return mixing.mix_sources(doc_sizes, weights, budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the default mix takes from each document."""
    usage = build_training_mix(read_corpus_table(spark, folder, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find the more common spelling of each word with at least 5 letters and 3 occurrences."""
    occurrences = spelling.extract_words(read_corpus_table(spark, folder, "documents"))
    return spelling.group_variants(spelling.count_words(occurrences))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to its near-duplicate group and flag the group's representative."""
    return EmbeddingDeduplicator().components(
        read_corpus_table(spark, folder, "embeddings")
    )


def is_anchor() -> Column:
    """Return whether `vec_id` is in the 2% of ids used as anchors for negative mining."""
    return col("vec_id") % 50 == 0


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every anchor."""
    return HardNegativeMiner().mine(
        read_corpus_table(spark, folder, "embeddings"), is_anchor()
    )


def _count(array_col: Column) -> Column:
    return size(array_col).cast("long")
