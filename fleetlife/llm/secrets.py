"""Detect and mask credentials in text.

Three regexes detect secrets with a known format. Other secrets are detected by their *novelty*:
the bytes a string adds when zstandard compresses it after its surrounding text, using a dictionary
of common identifiers. Names, paths and placeholders consist of common substrings and add little.
A random key is incompressible, and is reported if it appears in a sensitive context.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    desc,
    explode,
    lit,
    regexp_extract_all,
)

from fleetlife.llm.arrays import to_struct_array
from fleetlife.llm.frames import (
    with_text_annotations,
    collect_top_rows,
    unnest_with_text,
    text_or_empty,
    nest_document,
)

# Maps each kind with a known format to its regex and the minimum length of the `secret` group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<secret>[0-9a-f]{32,})", 32),
}
NOVEL_KIND = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL_KIND)

# The boundary of a word, or of one part of a snake_case or camelCase name.
_SUBWORD_BOUNDARY = r"(?:(?<![A-Za-z])|(?![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z]))"
# Indicators of a sensitive context: credential keywords, the password field of a URL, and
# service-specific key prefixes.
_SENSITIVE_NAME_RE = re.compile(
    rf"{_SUBWORD_BOUNDARY}(?i:(?:access|api|auth|client|db|private|secret)?"
    r"(?:pass(?:word|wd|phrase)|pwd|secret|token|key|credential|signature|cookie)s?"
    rf"|bearer|o?auth(?:ori[sz]ation|entication)?){_SUBWORD_BOUNDARY}"
    r"|://[^\s/:@]+:[^\s/:@]+@|\b(?:gh[opsu]_|glpat-|xox[abp]-|[rs]k[-_]|AIza|eyJ)",
    re.ASCII,
)
# Prose-like strings: a capitalised word, or words and short numbers joined as in a hyphenated name
# or a URL path. Rare words are also incompressible, but random keys don't have this form.
_PROSE_PART = r"(?:[A-Z]?[a-z]{1,20}+|[A-Z]{1,20}+|[0-9]{1,10}+)"
_PROSE_RE = re.compile(
    rf"[A-Z][a-z]+|/*+{_PROSE_PART}(?:[-_/+]++{_PROSE_PART})++[-/]*+=?"
)
# An identifier of two or more words in snake, kebab or camel case. Random keys don't have this
# form, so a leaked key can't enter the dictionary no matter how often it is duplicated.
_IDENTIFIER_PATTERN = (
    r"(?<![\w-])(?:[A-Za-z]{2,16}+(?:[_-][A-Za-z]{2,16}+){1,7}+"
    r"|[A-Z]?[a-z]{2,16}+(?:[A-Z][a-z]{2,16}+){1,7}+)(?![\w-])"
)
_CONSTANT_NAME_RE = re.compile("[A-Z]+(?:_[A-Z]+)+")
# Words commonly used in identifiers and placeholders.
_CODE_WORDS = """
    access account address admin application authentication authorization bearer bucket cache
    certificate change changeme client config configuration connection content context create
    credentials current database default development directory dummy encryption endpoint environment
    example expiration factory field file from generate handler header here identifier insert key
    length local manager message name options parameter password path placeholder private
    production profile provider public redacted refresh replace request required reset response
    sample secret security server service session settings signature signing storage store string
    test timeout token update user username validate value variable version your
""".split()

# Very short inputs are stored uncompressed, so this is prepended to a candidate scored on its own.
_PREAMBLE = "an_ordinary_local_constant_or_instance_attribute_"

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint>>"


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class NoveltyRule:
    """Settings for detecting secrets that have no known format."""

    # Minimum candidate length, in characters.
    min_length: int = 16
    # Minimum compressed bytes added per character. Identifiers add about 0.5, and keys about 1.
    min_novelty: float = 0.72
    # Number of characters before the candidate, on the same line, to search for a sensitive keyword.
    cue_distance: int = 40
    # Number of characters on each side of the candidate to use as compression context.
    context: int = 400
    # Number of corpus identifiers in the dictionary, selected by highest document frequency.
    n_identifiers: int = 4000


class SecretScanner:
    """Scans individual texts. It holds compressors, so each task creates its own instance."""

    def __init__(
        self, identifiers: Sequence[str] = (), rule: NoveltyRule = NoveltyRule()
    ):
        self._rule = rule
        self._shapes = [
            (kind, re.compile(p, re.ASCII), n)
            for kind, (p, n) in SECRET_PATTERNS.items()
        ]
        self._candidate = re.compile(
            rf"(?<![\w+/-])[\w+/-]{{{rule.min_length},}}=*", re.ASCII
        )
        self._with_names = _make_compressor(_build_raw_dictionary(identifiers))
        self._with_spelling = _make_compressor(_train_dictionary(identifiers))

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that `text[start:end]` adds.

        This is the lower of two estimates. One uses the surrounding text and the common
        identifiers, and the other the letter frequencies of identifiers. Other occurrences of the
        string are removed from the context, so that a repeated secret doesn't compress against
        itself.
        """
        context_size = self._rule.context
        candidate = text[start:end]
        context = f"{text[end : end + context_size]}\n{text[max(start - context_size, 0) : start]}"
        size_in_context = _marginal_compressed_size(
            self._with_names, context.replace(candidate, ""), candidate
        )
        normalized = (
            candidate.lower() if _CONSTANT_NAME_RE.fullmatch(candidate) else candidate
        )
        standalone_size = _marginal_compressed_size(
            self._with_spelling, _PREAMBLE, normalized
        )
        return min(size_in_context, standalone_size) / len(candidate)

    def scan(self, text: str, with_names: bool = False) -> list[Secret]:
        """Return all findings, sorted by start offset and then by the order of `SECRET_KINDS`.

        An assignment's span covers its value, or the whole match from the name on if `with_names`.
        """
        matches = [
            (kind, match)
            for kind, pattern, min_length in self._shapes
            for match in pattern.finditer(text)
            if len(match["secret"]) >= min_length
        ]
        findings = [
            Secret(kind, *m.span(0 if with_names else "secret")) for kind, m in matches
        ]
        matched_spans = {match.span("secret") for _, match in matches}
        findings += [
            Secret(NOVEL_KIND, *span)
            for span in self._novel_spans(text)
            if span not in matched_spans
        ]
        return sorted(
            findings, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
        )

    def _novel_spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._candidate.finditer(text):
            start, end = match.span()
            search_start = max(start - self._rule.cue_distance, 0)
            search_start = max(search_start, text.rfind("\n", search_start, start))
            if _PROSE_RE.fullmatch(match[0]) or not _SENSITIVE_NAME_RE.search(
                text, search_start, end + 1
            ):
                continue
            if self.novelty(text, start, end) >= self._rule.min_novelty:
                yield start, end


def find_common_identifiers(docs: DataFrame, limit: int) -> list[str]:
    """Return the top `limit` identifiers by document frequency, most common first."""
    identifiers = array_distinct(
        regexp_extract_all(text_or_empty(), lit(_IDENTIFIER_PATTERN), 0)
    )
    doc_counts = docs.select(explode(identifiers).alias("name")).groupBy("name").count()
    return [
        row.name for row in collect_top_rows(doc_counts, limit, desc("count"), "name")
    ]


def find_secrets(
    docs: DataFrame, rule: NoveltyRule = NoveltyRule(), with_names: bool = False
) -> DataFrame:
    """Add a `secrets` column listing the findings in each `text` as (`kind`, `start`, `end`).

    Findings of the same kind don't overlap, but those of different kinds may. A novel string is
    omitted if a pattern matched exactly the same span. Null and empty texts have no findings, and
    long texts are scanned in full. An existing `secrets` column is replaced. An assignment's span
    covers its value, or the whole match from the name on if `with_names`.
    """
    identifiers = find_common_identifiers(docs, rule.n_identifiers)

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        scanner = SecretScanner(identifiers, rule)
        findings = [scanner.scan(text or "", with_names) for text in texts.to_pylist()]
        return to_struct_array(secrets=pa.array(findings, pa.list_(_SPAN_TYPE)))

    return with_text_annotations(
        docs, "text", scan_batch, _SECRETS_SCHEMA, piece_bytes=8 << 20
    )


def mask_secrets(
    docs: DataFrame, rule: NoveltyRule = NoveltyRule(), mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each contiguous run of findings with `mask`. Texts without findings are unchanged."""
    identifiers = find_common_identifiers(docs, rule.n_identifiers)

    def mask_batch(texts: pa.Array) -> pa.StructArray:
        scanner = SecretScanner(identifiers, rule)
        masked = [
            _mask_text(text, scanner.scan(text or ""), mask)
            for text in texts.to_pylist()
        ]
        return to_struct_array(masked=pa.array(masked, pa.string()))

    annotated = with_text_annotations(
        nest_document(docs), "text", mask_batch, "masked string", piece_bytes=8 << 20
    )
    return unnest_with_text(annotated, coalesce("masked", "text"))


def _build_raw_dictionary(identifiers: Sequence[str]) -> zstandard.ZstdCompressionDict:
    """Build a raw-content dictionary of all code words and identifiers.

    Closer matches are cheaper to encode, so the most common identifiers come last.
    """
    case_variants = (f"{word}_ {word.upper()}_ {word.title()}" for word in _CODE_WORDS)
    content = " ".join([*case_variants, *reversed(identifiers)]).encode()
    return zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )


def _train_dictionary(identifiers: Sequence[str]) -> zstandard.ZstdCompressionDict:
    """Train a small dictionary that stores few identifiers but learns their letter frequencies."""
    triples = list(zip(_CODE_WORDS, _CODE_WORDS[1:], reversed(_CODE_WORDS)))
    snake_case_names = ["_".join(words) for words in triples]
    camel_case_names = [
        first + second.title() + third.title() for first, second, third in triples
    ]
    names = [*snake_case_names, *camel_case_names, *identifiers]
    return zstandard.train_dictionary(512, [name.encode() for name in names], k=32, d=6)


def _make_compressor(
    dictionary: zstandard.ZstdCompressionDict,
) -> zstandard.ZstdCompressor:
    # Use the optimal parser and the smallest match length so that parts of short names still match.
    params = zstandard.ZstdCompressionParameters.from_level(
        16, source_size=2048, dict_size=len(dictionary), min_match=3
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)


def _marginal_compressed_size(
    compressor: zstandard.ZstdCompressor, prefix: str, candidate: str
) -> int:
    with_candidate, baseline = (
        f"{prefix}{suffix}\n".encode() for suffix in (candidate, "")
    )
    return len(compressor.compress(with_candidate)) - len(compressor.compress(baseline))


def _mask_text(text: str, secrets: list[Secret], mask: str) -> str | None:
    if not secrets:
        return None
    parts, cursor = [], 0
    for secret in secrets:
        if not parts or secret.start > cursor:
            parts += [text[cursor : secret.start], mask]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
