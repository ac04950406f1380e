"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, repeated once per allowed epoch.
A document's *virtual finish time* is its queue's cumulative token count, including the document,
divided by the source's target. Sorting by that time interleaves the sources, so every contiguous
range of the mix contains them in their target proportions. The mix is truncated at the token budget.

Only ids and sizes are shuffled. Running sums over the queues and the mix are computed in slices, so
even a very large source never goes through a single task. Only DataFrame operations are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from fleetlife.llm.frames import WORD_PATTERN, text_or_empty, unnest_document
from fleetlife.operators.ordering import (
    SLICE,
    numbered,
    with_running_sums,
    range_partition,
)
from fleetlife.runtime import SLICE_ROWS, checkpoint, get_shuffle_partitions


@dataclass(frozen=True)
class MixResult:
    """Result of `mix_sources`."""

    # One row per document: doc_id, source, size.
    documents: DataFrame
    # One row per source: source, source_size, weight, target.
    targets: DataFrame
    # One row per use of a document: position (1-based), doc_id, source, epoch (1-based), size, taken.
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source's size and target, and its total tokens `taken`."""
        tokens_taken = self.schedule.groupBy("doc_id", "source", "size").agg(
            F.sum("taken").alias("taken")
        )
        doc_usage = _null_safe_left_join(
            self.documents, tokens_taken, ["doc_id", "source", "size"]
        )
        return _null_safe_left_join(
            doc_usage.fillna({"taken": 0}), self.targets, ["source"]
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return distinct rows of `doc_id`, `source` and `size`, the word count of `text`.

    A null text has size 0. Duplicate rows count as one document.
    """
    return checkpoint(_select_with_size(docs).distinct())


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source", isnull("source").alias("is_null")).distinct()
    ranked = numbered(sources, [], ["is_null", "source"], "rank")
    weight = array(*map(lit, pattern))[(col("rank") - 1) % len(pattern)]
    return ranked.select("source", weight.cast("double").alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 42,
) -> MixResult:
    """Mix documents with a `size` column by source `weight`, up to `budget_share` of all tokens.

    Targets are proportional to the weights but capped at `max_epochs` times the source's size; the
    excess is redistributed to the other sources by weight. A null source is treated like any other.
    Sources without a positive weight and documents of size 0 are excluded. Only the last document
    in the mix can be partially taken. The order depends on `seed`, never on partitioning, even when
    finish times tie. Long documents are not split, and empty input produces an empty mix.
    """
    n_documents, n_tokens = documents.agg(count("*"), F.sum("size")).first()
    budget = budget_share * (n_tokens or 0)
    targets = checkpoint(compute_source_targets(documents, weights, budget, max_epochs))
    spark = documents.sparkSession
    n_slices = max(
        math.ceil(n_documents * max_epochs / SLICE_ROWS.of(spark)),
        get_shuffle_partitions(spark),
    )
    finish_times = _compute_finish_times(documents, targets, max_epochs, seed, n_slices)
    return MixResult(
        documents,
        targets,
        _take_within_budget(finish_times, math.ceil(budget), n_slices),
    )


def compute_source_targets(
    documents: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source with its `source_size`, `weight` and `target` in tokens.

    Uses water-filling: each target is `min(capacity, level * weight)`. With sources sorted by the
    level at which they saturate, each yields a candidate level that assumes exactly the preceding
    sources are saturated. No candidate exceeds the true level and one equals it, so take the maximum.
    """
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = checkpoint(
        _null_safe_left_join(source_sizes, positive_weights, ["source"]).fillna(
            {"weight": 0}
        )
    )
    capacity = max_epochs * col("source_size")
    weight = col("weight")
    sort_keys = ["full_at", "source"]
    partitioned = range_partition(
        sources.filter(weight > 0).withColumn("full_at", capacity / weight),
        [],
        sort_keys,
    )
    running_sums = with_running_sums(
        partitioned, [], sort_keys, {"filled": capacity, "weighed": weight}
    )
    remaining_budget = budget - (col("filled") - capacity)
    candidate_levels = remaining_budget / (
        col("weighed_total") - col("weighed") + weight
    )
    level = running_sums.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn("target", least(capacity.cast("double"), level * weight))


def build_mixed_documents(docs: DataFrame, mix: MixResult) -> DataFrame:
    """Return the mixed documents, one row per use, with `position`, `epoch` and tokens `taken`.

    Existing columns with those names are replaced. The last document keeps its full text even if
    only its first `taken` tokens fit the budget.
    """
    join_key = struct("doc_id", "source", "size").alias("key")
    unique_docs = (
        _select_with_size(docs, struct("*").alias("doc"))
        .select(join_key, "doc")
        .dropDuplicates(["key"])
    )
    doc = col("doc")
    for name in ("position", "epoch", "taken"):
        doc = doc.withField(name, col(name))
    return unnest_document(
        mix.schedule.select(join_key, "*").join(unique_docs, "key"), doc
    )


def _select_with_size(docs: DataFrame, *extra_columns) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), *extra_columns)


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on `keys`, treating null keys as equal."""
    join_key = struct(*keys).alias("key")
    value_columns = [name for name in right.columns if name not in keys]
    return (
        left.select(join_key, "*")
        .join(right.select(join_key, *value_columns), "key", "left")
        .drop("key")
    )


def _compute_finish_times(
    documents: DataFrame, targets: DataFrame, max_epochs: int, seed: int, n_slices: int
) -> DataFrame:
    """Enqueue each document once per epoch and compute its virtual `finish` time."""
    epochs = explode(sequence(lit(1), lit(max_epochs))).alias("epoch")
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc_id"), 1)
    # The hash is uniformly distributed, so equal-width ranges split each queue into even slices.
    slice_id = (col("epoch") - 1) * n_slices + expr(f"lot div {2**63 // n_slices + 1}")
    queues = (
        documents.filter(col("size") > 0)
        .select("*", struct("source").alias("queue"), epochs)
        .withColumn("lot", sort_hash)
        .withColumn(SLICE, slice_id)
    )
    sort_keys = ["epoch", "lot", "doc_id", "size"]
    running_sums = with_running_sums(
        queues, ["queue"], sort_keys, {"queued": col("size")}
    )
    with_targets = _null_safe_left_join(
        running_sums, targets.select("source", "target"), ["source"]
    ).filter("target > 0")
    finish_time = (col("queued") / col("target")).alias("finish")
    return with_targets.select(finish_time, "source", "doc_id", "epoch", "size")


def _take_within_budget(
    finish_times: DataFrame, budget: int, n_slices: int
) -> DataFrame:
    """Sort all queued documents by finish time and truncate the result at `budget` tokens."""
    sort_keys = ["finish", "source"]
    partitioned = checkpoint(finish_times).repartitionByRange(n_slices, *sort_keys)
    # The checkpoint pins the sampled range bounds for both passes of the running sums.
    sliced = checkpoint(partitioned.withColumn(SLICE, spark_partition_id()))
    running_sums = with_running_sums(
        sliced, [], sort_keys, {"position": lit(1), "served": col("size")}
    )
    tokens_taken = least("size", budget - col("served") + col("size")).alias("taken")
    return running_sums.select(
        "position", "doc_id", "source", "epoch", "size", tokens_taken
    ).filter("taken > 0")
