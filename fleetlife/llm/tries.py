"""Distributed node ID assignment for a trie that is too large for a single task.

The strings are range-partitioned and sorted, and each task assigns IDs within its partition.
Strings with a common prefix are adjacent in sort order, so any node that spans partitions lies on
the path of a *boundary*, the first string of a partition. IDs for the trie of boundaries are
assigned once on the driver and shared by all tasks.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetlife.llm import arrays
from fleetlife.llm.frames import checkpoint_and_release_shuffle
from fleetlife.runtime import ConfigurableLimit, get_shuffle_partitions

# Strings per range partition. A task loads a whole partition, at about 100 bytes per character.
STRINGS_PER_RANGE = ConfigurableLimit("spark.fleetlife.llm.trieStrings", 200_000)

ROOT_NODE = 0


def with_trie_nodes(df: DataFrame, key_col: str, n_rows: int) -> DataFrame:
    """Add `place` and `nodes` to about `n_rows` rows with distinct, non-null strings in `key_col`.

    `place` increases in code-point order. `nodes[i]` is the node ID of the string's first `i` code
    points; two prefixes have the same ID if and only if they are equal. The list may be truncated
    once no other string shares the prefix.
    """
    spark = df.sparkSession
    n_partitions = max(
        math.ceil(n_rows / STRINGS_PER_RANGE.of(spark)), get_shuffle_partitions(spark)
    )
    sorted_df = df.repartitionByRange(n_partitions, key_col).sortWithinPartitions(
        key_col
    )
    # Checkpoint to fix the sampled range bounds, so that a retried task gets the same partition.
    partitioned_df = checkpoint_and_release_shuffle(
        sorted_df.withColumn("place", monotonically_increasing_id())
    )
    min_keys_df = partitioned_df.groupBy(spark_partition_id()).agg(F.min(key_col))
    boundaries = sorted(min_key for _, min_key in min_keys_df.collect())
    boundary_nodes, boundary_offsets = build_prefix_nodes(boundaries)
    boundary_paths = np.split(ROOT_NODE + 1 + boundary_nodes, boundary_offsets[1:-1])

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            paths = _find_shared_paths(
                table[key_col].to_pylist(), boundaries, boundary_paths
            )
            yield from table.append_column("nodes", paths).to_batches()

    nodes_df = partitioned_df.mapInArrow(
        assign_node_ids, f"{partitioned_df.schema.toDDL()}, nodes array<bigint>"
    )
    return nodes_df.withColumn(
        "nodes", array_prepend("nodes", lit(ROOT_NODE).cast("long"))
    )


def build_prefix_nodes(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trie node ID for each character of the sorted strings, and the string offsets.

    A node's ID is the position, in the concatenated strings, of the first character that reaches it.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    position = np.arange(len(code_points))
    depth = arrays.ranges(np.zeros_like(lengths), lengths)
    prev_length = np.repeat(np.append(0, lengths)[:-1], lengths)
    is_mismatch = (depth >= prev_length) | (
        code_points != code_points[position - prev_length]
    )
    is_new = (
        np.maximum.accumulate(np.where(is_mismatch, position, 0)) >= position - depth
    )
    depth_order = np.argsort(depth, kind="stable")
    nodes = np.empty_like(position)
    nodes[depth_order] = depth_order[
        np.maximum.accumulate(np.where(is_new[depth_order], position, 0))
    ]
    return nodes, arrays.lengths_to_offsets(lengths)


def _find_shared_paths(
    strings: list[str], boundaries: list[str], boundary_paths: list[np.ndarray]
) -> pa.ListArray:
    """For each string in a partition, return the node IDs it may share with any other string."""
    partition_idx = bisect_left(boundaries, strings[0])
    next_boundary = boundaries[partition_idx + 1 : partition_idx + 2]
    nodes, offsets = build_prefix_nodes(strings + next_boundary)
    global_ids = ((partition_idx + 1) << 32) + np.arange(len(nodes))
    is_shared = np.bincount(nodes, minlength=len(nodes)) > 1
    global_ids[: offsets[1]], is_shared[: offsets[1]] = (
        boundary_paths[partition_idx],
        True,
    )
    if next_boundary:
        global_ids[nodes[offsets[-2] :]] = boundary_paths[partition_idx + 1]
    shared_idx = np.flatnonzero(is_shared[nodes[: offsets[len(strings)]]])
    return arrays.to_list_array(
        arrays.find_segment_ids(offsets, shared_idx),
        global_ids[nodes[shared_idx]],
        len(strings),
    )
