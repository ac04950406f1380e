"""Test the corpus reports on the sample tables against reference SQL or Python results."""

import hashlib
import re

import duckdb
import pandas as pd
import pytest

from fleetlife.llm import definitions, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import to_multiset, without_repeated_bytes


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def docs(fleets) -> pd.DataFrame:
    return pd.read_parquet(f"{fleets}/documents.parquet").set_index("doc_id")


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_words, definitions.REPEATED_WORDS_SQL),
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.spelling_variants, definitions.SPELLING_VARIANTS_SQL),
        (queries.embedding_groups, definitions.EMBEDDING_GROUPS_SQL),
        (queries.hard_negatives, definitions.HARD_NEGATIVES_SQL),
    ],
    ids=["contamination", "words", "groups", "spelling", "embeddings", "negatives"],
)
def test_report_matches_reference_sql(spark, fleets, report, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{fleets}/{name}.parquet").create_view(name)
        assert_same_rows(report(spark, fleets), conn.sql(statement).to_arrow_table())


def test_repeated_bytes(spark, fleets, docs):
    rows = without_repeated_bytes(docs.text.items(), 50)
    expected = ((*counts, digest(deduplicated)) for *counts, deduplicated in rows)
    assert to_multiset(queries.repeated_bytes(spark, fleets)) == to_multiset(expected)


def test_secret_findings(spark, fleets, docs):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    rows = queries.secret_findings(spark, fleets).collect()
    for row in rows:
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, docs.text[row.doc_id])
            if len(match[1]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert list(row[1:4]) == [
            sum(s.startswith(kind) for s in spans) for kind, *_ in rules
        ]
        assert row.base_sha256 == digest(",".join(spans).encode())
        assert set(spans) <= set(row.spans.split(","))
    assert len(rows) == len(docs) and any(row.spans for row in rows)


def test_source_totals_are_within_one_document_of_target(spark, fleets, docs):
    rows = (
        queries.source_mix(spark, fleets).toPandas().set_index("doc_id").loc[docs.index]
    )
    assert (
        rows["size"] == docs.text.str.encode("utf-8").map(bytes.split).map(len)
    ).all()
    sources = rows.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"]).all()
