"""Test toxicity features against a word-by-word reference. The texts are synthetic."""

import math
import random
import string
from typing import NamedTuple

import pyarrow as pa
import pytest

from fleetlife.llm.toxic_features import FEATURE_NAMES, extract_toxicity_features


class WordTraits(NamedTuple):
    evidence: float = 0
    is_pronoun: bool = False
    is_disguised: bool = False
    is_shouted: bool = False


LEXICON = {"glor*": 9.0, "glorpis*": 12.0, "meh": 5.0, "zorg": 40.0}
SIGNAL_WORDS = {
    "you": WordTraits(is_pronoun=True),
    "¿TÚ?": WordTraits(is_pronoun=True, is_shouted=True),
    "y0u": WordTraits(is_pronoun=True, is_disguised=True),
    "Meh,": WordTraits(5),
    "glory": WordTraits(9),
    "(glorpish)": WordTraits(12),
    "idiot!": WordTraits(16),
    "1d10t": WordTraits(16, is_disguised=True),
    "STUUUPID": WordTraits(16, is_disguised=True, is_shouted=True),
    "z.o.r.g": WordTraits(40, is_disguised=True),
}
NEUTRAL_WORDS = ["the", "Über", "I", "glo", "1234", "?!", "漢字"]


def compute_expected_features(text: str) -> dict[str, float]:
    words = [SIGNAL_WORDS.get(word, WordTraits()) for word in text.split()]
    hits = [i for i, word in enumerate(words) if word.evidence >= 8]
    pronouns = [i for i, word in enumerate(words) if word.is_pronoun]
    distances = [abs(hit - pronoun) for hit in hits for pronoun in pronouns]
    n_words = max(len(words), 1)
    n_bytes = max(len(text.encode()), 1)
    tiers = {"weak": 4, "fair": 8, "strong": 16}
    counts = {
        tier: sum(word.evidence >= threshold for word in words)
        for tier, threshold in tiers.items()
    }
    return {
        "log_words": math.log(1 + len(words)),
        **{f"{tier}_hits": count for tier, count in counts.items()},
        **{f"{tier}_density": count / n_words for tier, count in counts.items()},
        "top_evidence": max((min(words[i].evidence, 32) for i in hits), default=0),
        "most_hits_nearby": max(
            (sum(0 <= b - a < 50 for b in hits) for a in hits), default=0
        ),
        "second_person_rate": len(pronouns) / n_words,
        "second_person_proximity": max(
            (1 / distance for distance in distances if distance <= 50), default=0
        ),
        "capital_rate": sum(map(text.count, string.ascii_uppercase)) / n_bytes,
        "shouted_rate": sum(word.is_shouted for word in words) / n_words,
        "punctuation_rate": sum(map(text.count, string.punctuation)) / n_bytes,
        "exclamation_rate": sum(map(text.count, "!?")) / n_bytes,
        "obfuscation_rate": sum(word.is_disguised for word in words) / n_words,
        "obfuscated_hits": sum(words[i].is_disguised for i in hits),
    }


@pytest.mark.parametrize("dilution", [1, 10, 100])
def test_batch_features_match_per_text_reference(dilution):
    rng = random.Random(dilution)
    vocabulary = [*SIGNAL_WORDS, *NEUTRAL_WORDS * dilution]
    word_counts = [rng.choice([0, 1, 3, 60, 400]) for _ in range(100)]
    texts = [
        None,
        *(rng.choice(" \n\t").join(rng.choices(vocabulary, k=n)) for n in word_counts),
    ]
    for text, row in zip(
        texts, extract_toxicity_features(pa.array(texts), LEXICON), strict=True
    ):
        assert dict(zip(FEATURE_NAMES, row, strict=True)) == pytest.approx(
            compute_expected_features(text or "")
        )
