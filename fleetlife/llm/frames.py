"""Helpers for applying this package's batch functions to DataFrames."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetlife.llm.text import byte_lengths, split_by_size
from fleetlife.runtime import checkpoint

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Bytes of text per call to a batch function, chosen so that its arrays fit in the CPU cache.
BATCH_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of `df` not in `names`, ignoring case. `names` must be lowercase."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in names
    )
    return [col(f"`{name}`") for name in escaped_names]


def with_text_annotations(
    df: DataFrame,
    text_col: str,
    batch_fn: Callable[[pa.Array], pa.StructArray],
    schema: str,
    piece_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, computed by applying `batch_fn` to batches of `text_col`.

    Only the text is sent to Python, and only once, regardless of how the new columns are used.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @arrow_udf(output_schema)
    def annotate(texts: pa.Array) -> pa.Array:
        outputs = (
            batch_fn(texts[chunk])
            for chunk in split_by_size(byte_lengths(texts), piece_bytes)
        )
        return pa.concat_arrays([output.cast(arrow_type) for output in outputs])

    passthrough_columns = columns_except(df, *output_schema.names)
    struct_name = output_schema.names[0]
    # Mark the UDF nondeterministic, or the optimizer would copy it into every filter on its results.
    results = annotate.asNondeterministic()(col(text_col).cast("string"))
    return df.select(*passthrough_columns, results.alias(struct_name)).select(
        *passthrough_columns, f"{struct_name}.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of `text` with `replacement`. Spans must be sorted, disjoint byte ranges."""

    def splice(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], octet_length(text_bytes).cast("long"))
        segments = zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), replacement)

    return when(size(spans) > 0, let(text.cast("binary"), splice)).otherwise(text)


def nest_document(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a `doc` struct, avoiding collisions with temporary columns."""
    return docs.select(struct("*").alias("doc"), "text")


def unnest_document(df: DataFrame, doc: Column) -> DataFrame:
    """Expand the fields of the `doc` struct into top-level columns."""
    return df.select(doc.alias("doc")).select("doc.*")


def unnest_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unnest `doc` with its text replaced. If present, `n_chars` is recomputed when the text changes."""
    doc_schema = df.schema["doc"].dataType
    doc = col("doc").withField("text", col("new_text"))
    if "n_chars" in doc_schema.names:
        length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        is_changed = col("new_text") != col("doc.text")
        doc = doc.withField(
            "n_chars", when(is_changed, length).otherwise(col("doc.n_chars"))
        )
    return unnest_document(df.select("doc", text.alias("new_text")), doc)


def collect_top_rows(df: DataFrame, n: int, *order_by: Column | str) -> list[Row]:
    """Collect the top `n` rows. Checkpointing first avoids fetching `n` rows from every task."""
    return checkpoint(df.orderBy(*order_by).limit(n)).collect()


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark delete its upstream shuffle files immediately.

    Otherwise the shuffle files of every step stay on disk until the next garbage collection.
    """
    conf = df.sparkSession.conf
    # A DataFrame reads this setting when it is created, so it is restored before any job runs.
    with df.sparkSession.sparkContext._lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(df_with_cleanup)
