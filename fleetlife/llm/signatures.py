"""Shingle sets, and k-wise prefix filter signatures for finding all similar pairs among them.

Tokens (here, shingles) are ordered from rare to frequent and assigned to classes by frequency.
Class `k` is indexed by combinations of `k` tokens, so two sets that only share a frequent token
don't become a candidate pair (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016). To limit the
number of combinations, each class is hash-partitioned into *groups*, and tokens are combined only
within their group.

If another set shares no combination with a set's prefix, it contains at most `k - 1` of the
prefix's tokens from each group. Every further token is a guaranteed *mismatch*. The prefix is
extended until its mismatches exceed what the threshold allows, so two similar sets always share a
signature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from fleetlife.llm import arrays
from fleetlife.llm.text import Texts


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set `i` is `tokens[bounds[i]:bounds[i + 1]]`, ascending."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build each text's set of distinct lowercase `width`-word shingles.

        A text with fewer than `width` words has one shingle of all its words, or none if empty.
        """
        words = texts.lowered().words()
        padding = width - 1
        # Zero-pad each text so that a short text still produces one complete shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        starts = arrays.ranges(
            words.bounds[:-1] + padding * np.arange(len(texts)), counts
        )
        tokens = arrays.hash_ngrams(padded, width)[starts]
        bounds = arrays.lengths_to_offsets(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            tokens[start:end].sort()
        distinct_idx = np.flatnonzero(
            arrays.is_run_start(tokens, arrays.lengths_to_segment_ids(counts))
        )
        return cls(tokens[distinct_idx], np.searchsorted(distinct_idx, bounds))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.bounds[number] : self.bounds[number + 1]]

    def overlap(self, left: int, right: int) -> int:
        """Return the size of the intersection of two sets."""
        merged = np.concatenate([self[left], self[right]])
        merged.sort(kind="stable")
        return np.count_nonzero(merged[1:] == merged[:-1])


@dataclass(frozen=True)
class PrefixFilterScheme:
    """Generates prefix filter signatures for a given Jaccard threshold."""

    threshold: Fraction
    # Maximum document frequency of each class except the last, starting from class 1.
    class_limits: Sequence[int] = (64, 8192)

    def signatures(self, sets: ShingleSets, frequencies: np.ndarray) -> np.ndarray:
        """Return rows of (set id, signature, maximum partner size), sorted by set id.

        If a signature is the first that two similar sets share, neither set is larger than the
        other's maximum partner size, which is derived from the mismatches before that signature.
        Tokens that occur in only one set are skipped.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = sets.sizes
        set_ids = arrays.lengths_to_segment_ids(sets.sizes)
        min_overlap = -(-sizes * numerator // denominator)
        n_unique = np.bincount(set_ids[frequencies < 2], minlength=len(sizes))
        max_mismatches = sizes - min_overlap - n_unique
        shared_idx = np.flatnonzero((frequencies > 1) & (max_mismatches >= 0)[set_ids])
        shared_idx = shared_idx[
            np.argsort(
                set_ids[shared_idx] << 32 | frequencies[shared_idx], kind="stable"
            )
        ]
        set_ids = set_ids[shared_idx]
        tokens = sets.tokens[shared_idx]
        classes = np.searchsorted(self.class_limits, frequencies[shared_idx]) + 1

        # Groups depend on the smaller set's scale, so emit signatures at each possible partner scale.
        min_scale = _floor_log2(min_overlap)[set_ids]
        max_scale = _floor_log2(sizes)[set_ids]
        rows = [np.empty((0, 3), np.int64)]
        for scale in range(max_scale.max(initial=0) + 1):
            idx = np.flatnonzero((min_scale <= scale) & (scale <= max_scale))
            rows += self._signed(
                set_ids[idx], tokens[idx], classes[idx], max_mismatches, scale
            )
        rows = np.concatenate(rows)
        set_ids, signature, mismatches = rows[np.argsort(rows[:, 0], kind="stable")].T
        max_overlap = (sizes - n_unique)[set_ids] - mismatches
        max_partner_size = (
            max_overlap * (denominator + numerator) // numerator - sizes[set_ids]
        )
        return np.column_stack([set_ids, signature, max_partner_size])

    def _signed(
        self,
        set_ids: np.ndarray,
        tokens: np.ndarray,
        classes: np.ndarray,
        max_mismatches: np.ndarray,
        scale: int,
    ) -> Iterator[np.ndarray]:
        """Yield rows of (set id, signature, preceding mismatches) from globally ordered tokens."""
        n_groups = self._group_count(scale)
        arity = classes if n_groups else np.ones_like(classes)
        groups = (tokens % max(n_groups, 1)).astype(np.int64) * (
            len(self.class_limits) + 2
        ) + arity
        group_order = np.argsort(set_ids << 32 | groups, kind="stable")
        group_sizes = np.diff(
            arrays.find_run_offsets(set_ids[group_order], groups[group_order])
        )
        group_rank = np.empty(len(tokens), np.int64)
        group_rank[group_order] = arrays.ranges(np.zeros_like(group_sizes), group_sizes)

        mismatches = arrays.lengths_to_offsets(group_rank >= arity - 1)
        mismatches = mismatches[:-1] - mismatches[np.searchsorted(set_ids, set_ids)]
        prefix_idx = group_order[(mismatches <= max_mismatches[set_ids])[group_order]]
        set_ids, tokens, arity, group_rank, mismatches = (
            values[prefix_idx]
            for values in (set_ids, tokens, arity, group_rank, mismatches)
        )
        for k in np.unique(arity):
            # Build each combination backwards from its last token, adding earlier tokens of its group.
            last = first = np.flatnonzero(arity == k)
            digests = tokens[last] + np.uint64(scale)
            for _ in range(k - 1):
                n_choices = group_rank[first]
                last = np.repeat(last, n_choices)
                first = arrays.ranges(first - n_choices, n_choices)
                digests = (
                    np.repeat(digests, n_choices) * arrays.GOLDEN_RATIO_64
                    + tokens[first]
                )
            yield np.column_stack(
                [set_ids[last], digests.view(np.int64), mismatches[last]]
            )

    def _group_count(self, scale: int) -> int:
        """Return the number of groups per class, or 0 if small sets must use single-token signatures.

        The number of tokens not counted as mismatches must be below any overlap at this scale.
        Otherwise even a whole set might not accumulate enough mismatches.
        """
        n_classes = len(self.class_limits) + 1
        uncounted_per_group = max(n_classes * (n_classes - 1) // 2, 1)
        return int(2**scale * self.threshold / (4 * uncounted_per_group))


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    """Return floor(log2(size)) for each size, treating 0 as 1."""
    return np.frexp(np.maximum(sizes, 1))[1] - 1
