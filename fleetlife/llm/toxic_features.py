"""Dense features for toxicity classification, computed from the text alone."""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlife.llm import arrays
from fleetlife.llm.text import Texts

# Common English insults, always included in the lexicon regardless of the training labels.
INSULTS = """
    asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag stupid worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves youre
    du dich dir dein deine euch
    tu te toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros
""".split()
# Maps leetspeak characters in obfuscated words back to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

# A lexicon term is a whole word or a stem: a prefix of one of these lengths plus `STEM_MARKER`.
STEM_LENGTHS = (4, 5, 7)
STEM_MARKER = "*"
# Minimum evidence, in nats, for a term to count as a weak, fair or strong signal.
TIER_THRESHOLDS = (4.0, 8.0, 16.0)

FEATURE_NAMES = (
    "log_words",
    *(
        f"{tier}_{kind}"
        for tier in ("weak", "fair", "strong")
        for kind in ("density", "hits")
    ),
    "top_evidence",
    "most_hits_nearby",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)

_NEARBY_WORDS = 50
_EDGE_PUNCTUATION = ".,;:!?\"'()[]{}<>|*_-«»¿¡“”‘’…"
_NON_LETTERS_RE = re.compile(r"[\W\d_]+")
_REPEATED_CHARS_RE = re.compile(r"(.)\1{2,}")
_OBFUSCATED_PATTERN = r"\pL[0-9@$!*._]+\pL|^[0-9@$]\pL{2}|" + "|".join(
    3 * c for c in string.ascii_lowercase
)


@dataclass(frozen=True)
class Spellings:
    """The words of a batch, dictionary-encoded so each vocabulary entry is normalised only once."""

    counts: np.ndarray
    codes: np.ndarray
    # Per vocabulary entry: the normalised lowercase form, and flags for obfuscation and all caps.
    plain: pa.Array
    is_disguised: np.ndarray
    is_shouted: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Spellings":
        words = texts.words()
        encoded = words.encoded()
        trimmed = pc.utf8_trim(encoded.dictionary.cast(pa.string()), _EDGE_PUNCTUATION)
        lowercased = pc.utf8_lower(trimmed)
        is_obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATED_PATTERN)
        needs_cleanup = pc.or_(is_obfuscated, pc.invert(pc.utf8_is_alpha(lowercased)))
        deobfuscated = pa.array(
            map(_deobfuscate, lowercased.filter(needs_cleanup).to_pylist()), pa.string()
        )
        is_all_caps = pc.and_(
            pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1)
        )
        return cls(
            words.counts,
            encoded.indices.to_numpy(),
            pc.replace_with_mask(lowercased, needs_cleanup, deobfuscated),
            np.asarray(is_obfuscated),
            np.asarray(is_all_caps),
        )

    def distinct_words(self) -> pa.ListArray:
        """Return the normalised forms of each text's distinct words."""
        pairs = np.sort(arrays.lengths_to_segment_ids(self.counts) << 32 | self.codes)
        pairs = pairs[arrays.is_run_start(pairs)]
        return arrays.to_list_array(
            pairs >> 32, self.plain.take(pairs & 0xFFFFFFFF), len(self.counts)
        )

    def evidence(self, lexicon: Mapping[str, float]) -> np.ndarray:
        """Return, for each word in the batch, the highest evidence among its matching terms."""
        terms = pa.array(list(lexicon), pa.string())
        scores = np.array([*lexicon.values(), 0.0])
        stems = (
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in STEM_LENGTHS
        )
        forms = [
            self.plain,
            *(pc.binary_join_element_wise(s, STEM_MARKER, "") for s in stems),
        ]
        form_scores = [
            scores[pc.index_in(form, terms).fill_null(-1).to_numpy()] for form in forms
        ]
        return np.max(form_scores, axis=0)[self.codes]


def extract_toxicity_features(
    column: pa.Array, lexicon: Mapping[str, float]
) -> np.ndarray:
    """Compute a feature matrix with one row per text and columns in `FEATURE_NAMES` order.

    `lexicon` maps learned terms to their evidence. An empty text yields a row of zeros.
    """
    texts = Texts.of(column)
    spellings = Spellings.of(texts)
    codes = spellings.codes
    text_idx = arrays.lengths_to_segment_ids(spellings.counts)
    insults = {
        word: max(lexicon.get(word, 0.0), TIER_THRESHOLDS[-1]) for word in INSULTS
    }
    evidence = spellings.evidence({**lexicon, **insults})
    hits = np.flatnonzero(evidence >= TIER_THRESHOLDS[1])
    is_pronoun = np.asarray(
        pc.is_in(spellings.plain, pa.array(SECOND_PERSON_PRONOUNS))
    )[codes]
    is_obfuscated = spellings.is_disguised[codes]

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[selection], minlength=len(texts))

    def rate_per_text(selection: np.ndarray) -> np.ndarray:
        return count_per_text(selection) / np.maximum(spellings.counts, 1)

    def max_per_text(hit_values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, text_idx[hits], hit_values)
        return result

    # Pack the text index into the high bits so words from different texts never count as nearby.
    hit_pos, pronoun_pos = (
        text_idx[idx] << 32 | idx for idx in (hits, np.flatnonzero(is_pronoun))
    )
    pronoun_pos = np.concatenate([[-(1 << 62)], pronoun_pos, [1 << 62]])
    next_idx = np.searchsorted(pronoun_pos, hit_pos)
    distance = np.minimum(
        pronoun_pos[next_idx] - hit_pos, hit_pos - pronoun_pos[next_idx - 1]
    )
    return np.column_stack(
        [
            np.log1p(spellings.counts),
            *(
                agg(evidence >= threshold)
                for threshold in TIER_THRESHOLDS
                for agg in (rate_per_text, count_per_text)
            ),
            max_per_text(np.minimum(evidence[hits], 2 * TIER_THRESHOLDS[-1])),
            max_per_text(
                np.searchsorted(hit_pos, hit_pos + _NEARBY_WORDS)
                - np.arange(len(hit_pos))
            ),
            rate_per_text(is_pronoun),
            max_per_text((distance <= _NEARBY_WORDS) / np.maximum(distance, 1)),
            _byte_frequency(texts, string.ascii_uppercase),
            rate_per_text(spellings.is_shouted[codes]),
            _byte_frequency(texts, string.punctuation),
            _byte_frequency(texts, "!?"),
            rate_per_text(is_obfuscated),
            count_per_text(hits[is_obfuscated[hits]]),
        ]
    )


def _deobfuscate(word: str) -> str:
    """Normalise an obfuscated word such as `st.u.p1d` or `stuuupid`. Numbers become empty."""
    if not any(map(str.isalpha, word)):
        return ""
    return _REPEATED_CHARS_RE.sub(
        r"\1", _NON_LETTERS_RE.sub("", word.translate(_LEETSPEAK_TABLE))
    )


def _byte_frequency(texts: Texts, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(code) in characters for code in range(256))
    match_offsets = np.flatnonzero(
        np.frombuffer(texts.data.translate(lookup_table), bool)
    )
    return np.diff(np.searchsorted(match_offsets, texts.bounds)) / np.maximum(
        np.diff(texts.bounds), 1
    )
