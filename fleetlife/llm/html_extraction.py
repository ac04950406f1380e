"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of leaf blocks. Each block is encoded as a feature vector of its tag path,
hashed words and a few numeric features, and a bidirectional LSTM over the whole sequence classifies
every block. The nearest ancestors with a role get their own features, including the fraction of the
page they cover. This distinguishes a real sidebar from a wrapper that is only named like one.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, octet_length, xxhash64

from fleetlife.llm import arrays, bilstm
from fleetlife.llm.frames import with_text_annotations, collect_top_rows
from fleetlife.llm.html_blocks import (
    BOILERPLATE_BITS,
    CONTAINER_BITS,
    PATH_BITS,
    ROLE_BITS,
    TAG_BITS,
    Block,
    extract_leaf_blocks,
)
from fleetlife.llm.html_examples import LayoutGenerator, label_from_markup
from fleetlife.llm.text import ALPHANUMERIC, Texts
from fleetlife.sources.store import load_state, save_state

_WORD_BUCKETS = 32
_PATH_BYTES = -(-PATH_BITS // 8)
# Maximum training sequence length, in blocks. Longer pages are split into chunks.
_TRAINING_BLOCKS = 300
# Placeholder texts for the synthetic layouts, used when the sampled pages contain no text.
_FILLER_TEXTS = [" ".join(["text"] * n_words) for n_words in (3, 10, 30, 60, 100)]


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network that classifies blocks as main text or boilerplate."""

    network: bilstm.BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 300,
        max_bytes: int = 32 << 20,
        seed: int = 42,
    ) -> "BlockLabeller":
        """Train on a deterministic, hash-based sample of the `html` column.

        The sample is limited to `max_pages` distinct pages and `max_bytes` in total. These limits
        apply only to training.
        """
        non_null_df = pages.select("html").dropna()
        page_hash = xxhash64(lit(seed), "html")
        sizes_df = non_null_df.select(
            page_hash.alias("lot"), octet_length("html")
        ).distinct()
        sampled_hashes, remaining_bytes = [], max_bytes
        for hash_value, size in collect_top_rows(sizes_df, max_pages, "lot"):
            if size <= remaining_bytes:
                sampled_hashes.append(hash_value)
                remaining_bytes -= size
        sample_df = non_null_df.filter(page_hash.isin(sampled_hashes)).distinct()
        return cls.of_pages(sorted(row.html for row in sample_df.collect()), seed=seed)

    @classmethod
    def of_pages(
        cls, pages: Sequence[str], n_layouts: int = 3000, seed: int = 42
    ) -> "BlockLabeller":
        """Train on the pages with article markup, plus synthetic layouts of all pages' text.

        If no page has article markup, logs a warning and trains on the synthetic layouts alone.
        """
        examples = list(filter(None, map(label_from_markup, pages)))
        if not examples:
            warning = "None of %d pages marks its article; learning from generated layouts alone"
            logging.getLogger(__name__).warning(warning, len(pages))
        texts = [block.text for page in pages for block in extract_leaf_blocks(page)]
        generator = LayoutGenerator(texts or _FILLER_TEXTS, seed)
        examples += [generator.example() for _ in range(n_layouts)]
        blocks, labels = zip(*examples, strict=True)
        _, features, lengths = encoded(blocks)
        positions = arrays.ranges(np.zeros_like(lengths), lengths)
        split_points = np.flatnonzero(positions % _TRAINING_BLOCKS == 0)[1:]
        chunks = np.split(features, split_points), np.split(
            np.concatenate(labels), split_points
        )
        return cls(bilstm.train(list(zip(*chunks, strict=True)), seed=seed))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network weights as a new version at `path`."""
        save_state(
            spark, path, {name: w.tolist() for name, w in self.network.weights.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BlockLabeller":
        weights = {
            name: np.array(w, np.float32) for name, w in load_state(spark, path).items()
        }
        return cls(bilstm.BiLstm(weights))

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Return each page's main text: the blocks classified as such, in order, one per line."""
        texts, features, lengths = encoded(
            [extract_leaf_blocks(page or "") for page in pages.to_pylist()]
        )
        is_main = self.network.logits(features, lengths) > 0
        main_blocks = arrays.to_list_array(
            arrays.lengths_to_segment_ids(lengths)[is_main],
            texts.filter(is_main),
            len(pages),
        )
        return pc.binary_join(main_blocks, "\n")

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main text of `html` as `text`, and its length as `n_chars`.

        Character references are decoded and whitespace within a block is collapsed. The text is
        empty for null pages and pages with no main text. Pages are never truncated, existing `text`
        and `n_chars` columns are overwritten, and no shuffle is required.
        """
        extracted = with_text_annotations(
            pages,
            "html",
            lambda html: arrays.to_struct_array(text=self.main_texts(html)),
            "text string",
        )
        return extracted.withColumn("n_chars", length("text").cast("long"))


def encoded(
    pages: Sequence[Sequence[Block]],
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the texts and feature vectors of all blocks, and the number of blocks per page."""
    lengths = np.array([len(page) for page in pages])
    blocks = list(chain.from_iterable(pages))
    texts = pa.array([block.text for block in blocks], pa.string())
    page_ids = arrays.lengths_to_segment_ids(lengths)
    packed_paths = b"".join([block.path.to_bytes(_PATH_BYTES) for block in blocks])
    paths = np.unpackbits(
        np.frombuffer(packed_paths, np.uint8).reshape(-1, _PATH_BYTES), axis=1
    )

    words = Texts.of(texts).lowered().words(ALPHANUMERIC)
    flat_idx = arrays.lengths_to_segment_ids(words.counts) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).view(int)
    hashed_tf = np.bincount(flat_idx, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )

    link_density = np.array([block.link_share for block in blocks])
    parent_keys = page_ids << 32 | np.array(
        [block.parent for block in blocks], np.int64
    )
    non_link_words = words.counts * (1 - link_density)
    parent_idx = np.unique(parent_keys, return_inverse=True)[1]
    numeric_features = [
        np.ones(len(blocks)),
        np.tanh(np.log1p(words.counts) / 4),
        link_density,
        arrays.is_run_start(parent_keys),
        np.bincount(parent_idx, non_link_words)[parent_idx]
        / (np.bincount(page_ids, non_link_words)[page_ids] + 1),
        *_role_span_features(blocks, lengths, non_link_words),
    ]
    features = [
        paths,
        hashed_tf / (words.counts[:, None] + _WORD_BUCKETS),
        np.column_stack(numeric_features),
    ]
    return texts, np.hstack(features, dtype=np.float32), lengths


def _role_span_features(
    blocks: Sequence[Block], lengths: np.ndarray, non_link_words: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield role, distance and coverage features for the nearest container and boilerplate spans."""
    offsets = arrays.lengths_to_offsets(lengths)
    page_ids = arrays.lengths_to_segment_ids(lengths)
    span_rows = [
        (
            b.depth,
            b.path & TAG_BITS["h1"],
            s.roles,
            s.firm_roles,
            s.depth,
            s.first,
            s.end,
        )
        for b in blocks
        for s in (b.container, b.clutter)
    ]
    container, boilerplate = (
        np.array(span_rows, np.int64).reshape(-1, 2, 7).transpose(1, 2, 0)
    )
    block_depth, h1_bit, _, _, container_depth, *_ = container
    boilerplate_depth = boilerplate[4]
    yield from (
        container_depth > boilerplate_depth,
        container_depth < boilerplate_depth,
    )
    # Counts to sum over each span: non-link words, headlines, and non-link words in a container.
    counts = np.column_stack(
        [non_link_words, h1_bit > 0, non_link_words * (container_depth > 0)]
    )
    prefix_sums = np.vstack([np.zeros(3), np.cumsum(counts, axis=0)])
    page_totals = prefix_sums[offsets[page_ids + 1]] - prefix_sums[offsets[page_ids]]
    for mask, (*_, roles, firm_roles, depth, start, end) in zip(
        (CONTAINER_BITS, BOILERPLATE_BITS), (container, boilerplate), strict=True
    ):
        yield from (roles & bit > 0 for bit in ROLE_BITS.values() if bit & mask)
        yield from (
            roles & ~mask > 0,
            firm_roles & mask > 0,
            (roles > 0) / (1 + block_depth - depth),
        )
        span_totals = (
            prefix_sums[offsets[page_ids] + end]
            - prefix_sums[offsets[page_ids] + start]
        )
        yield from (span_totals / np.maximum(page_totals, 1)).T
        # Soft indicator of whether the page has non-link text outside all spans of this type.
        yield np.tanh(
            np.bincount(page_ids, non_link_words * (roles == 0))[page_ids] / 20
        ) * (roles > 0)
