"""Tests for HTML block segmentation, BiLSTM gradients and held-out extraction accuracy."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetlife.llm.bilstm import BiLstm
from fleetlife.llm.html_blocks import extract_leaf_blocks
from fleetlife.llm.html_examples import LayoutGenerator
from fleetlife.llm.html_extraction import BlockLabeller, encoded
from fleetlife.llm.tables import read_corpus_table
from tests.llm.corpora import to_multiset, documents
from tests.llm.layouts import (
    NAV_LINKS,
    MISLEADING_LAYOUTS,
    SIMPLE_LAYOUTS,
    ARTICLE_TEXT,
    VARIED_LAYOUTS,
)


@pytest.fixture(scope="module")
def pages(spark, fleets):
    return read_corpus_table(spark, fleets, "pages")


@pytest.fixture(scope="module")
def labeller(pages):
    return BlockLabeller.fit(pages, max_pages=100)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>t</title><p>a <B>b</B>c<br>d\n&amp;lt; &#233;<p>e",
            ["a bc d &lt; é", "e"],
        ),
        (
            '<script>x="</p>"</script><!-- <p>no --><a title="a>b">1 < 2</a></div>',
            ["1 < 2"],
        ),
        ("<div>a<p>b</p>c</div><style>p{}", ["a", "b", "c"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};<p class='", ["A�"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, ["deep"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<i style='DISPLAY: none'>f</i>",
            ["ae"],
        ),
        ("<p>a<input hidden>b<b title=hidden>c</b><span hidden>d<p>e", ["abc", "e"]),
    ],
    ids=range(7),
)
def test_extract_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_logits_match_reference_forward_pass():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 0, 3])
    inputs = rng.normal(size=(10, 4))
    network = BiLstm.initial(4, 3, rng)
    weights = network.weights
    expected = inputs @ network.weights["direct"]
    for rows in np.split(np.arange(10), np.cumsum(lengths)):
        for direction, order in enumerate([rows, rows[::-1]]):
            cell = hidden = np.zeros(3)
            for row in order:
                gates = inputs[row] @ weights["input"][direction]
                gates += hidden @ weights["recurrent"][direction]
                forget_gate, output_gate = np.split(1 / (1 + np.exp(-gates[:6])), 2)
                cell = forget_gate * cell + (1 - forget_gate) * np.tanh(gates[6:])
                hidden = output_gate * np.tanh(cell)
                expected[row] += hidden @ weights["output"][direction, :, 0]
    assert network.logits(inputs, lengths) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 0, 3])
    inputs = rng.normal(size=(10, 4))
    labels = rng.random(10) < 0.5
    weights = {
        k: 5 * w.astype(float) for k, w in BiLstm.initial(4, 3, rng).weights.items()
    }

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        logits = BiLstm(weights | {name: weights[name] + perturbation}).logits(
            inputs, lengths
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in BiLstm(weights).gradients(inputs, lengths, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-5)


def test_extracts_article_text_from_sample_pages(pages, labeller):
    for row in labeller.extract(pages).collect():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_reloaded_labeller_generalizes_to_unseen_layouts(spark, labeller, tmp_path):
    labeller.save(spark, str(tmp_path))
    loaded = BlockLabeller.load(spark, str(tmp_path))
    assert loaded.main_texts(pa.array(SIMPLE_LAYOUTS)).to_pylist() == [
        ARTICLE_TEXT
    ] * len(SIMPLE_LAYOUTS)


def test_misleading_markup_does_not_drop_article_text(labeller):
    assert labeller.main_texts(pa.array(MISLEADING_LAYOUTS)).to_pylist() == [
        ARTICLE_TEXT
    ] * len(MISLEADING_LAYOUTS)


def test_precision_and_recall_on_varied_layouts(labeller):
    blocks = "\n".join(
        labeller.main_texts(pa.array(VARIED_LAYOUTS)).to_pylist()
    ).splitlines()
    n_correct = sum(block in ARTICLE_TEXT.splitlines() for block in blocks)
    assert n_correct >= 0.9 * max(
        len(blocks), len(VARIED_LAYOUTS) * len(ARTICLE_TEXT.splitlines())
    )


def test_lstm_context_outperforms_block_features_alone(pages, labeller):
    texts = [
        block.text for row in pages.head(50) for block in extract_leaf_blocks(row.html)
    ]
    generator = LayoutGenerator(texts, seed=7)
    blocks, labels = zip(*(generator.example() for _ in range(500)), strict=True)
    _, vectors, lengths = encoded(blocks)
    weights = labeller.network.weights

    def compute_error_rate(network: BiLstm) -> float:
        return np.mean((network.logits(vectors, lengths) > 0) != np.concatenate(labels))

    without_lstm = BiLstm(weights | {"output": 0 * weights["output"]})
    assert (
        compute_error_rate(labeller.network) < 0.015 < compute_error_rate(without_lstm)
    )


def test_fit_includes_large_pages_up_to_max_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        BlockLabeller, "of_pages", lambda pages, seed: list(map(len, pages))
    )
    large_pages_df = spark.range(5).selectExpr("repeat(string(id), 400000) AS html")
    assert BlockLabeller.fit(large_pages_df, max_bytes=1_000_000) == [400_000] * 2


def test_edge_case_rows(spark, labeller):
    long_page = f"<nav>{NAV_LINKS}</nav><article>{'<p>one of many' * 20_000}</article><footer>end</footer>"
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, f"<nav>{NAV_LINKS}</nav>"),
        (3, long_page),
    ]
    docs_df = documents(spark, rows)
    extracted_df = labeller.extract(docs_df.withColumn("html", docs_df.text)).select(
        "doc_id", "text"
    )
    expected = [
        (1, ""),
        (1, ""),
        (None, ""),
        (2, ""),
        (3, "\n".join(["one of many"] * 20_000)),
    ]
    assert to_multiset(extracted_df) == to_multiset(expected)


def test_empty_table(pages, caplog):
    assert BlockLabeller.fit(pages.limit(0)).extract(pages.limit(0)).count() == 0
    assert "generated layouts alone" in caplog.text
