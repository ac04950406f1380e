"""End-to-end tests that the corpus pipeline removes injected bad data and keeps the rest."""

import random
import shutil

import pandas as pd

import corpus_pipeline
from fleetlife.llm.tables import TABLE_COLUMNS
from fleetlife.runtime import checkpoint_to_parquet
from tests.llm.corpora import CONFLICTING_COLUMNS, to_multiset, documents


def run_pipeline_stages(
    spark, docs: pd.DataFrame, sample_dir: str, work_dir
) -> dict[str, pd.DataFrame]:
    """Run the pipeline and return each stage's output, keyed by stage name."""
    docs.to_parquet(work_dir / "documents.parquet", index=False)
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", work_dir)
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "stages"))
    return {
        name: pd.read_parquet(work_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES
    }


def test_every_stage_takes_effect(spark, fleets, tmp_path):
    docs = pd.read_parquet(f"{fleets}/documents.parquet")
    rng = random.Random(0)
    benchmark_text = pd.read_parquet(f"{fleets}/benchmark.parquet").text[0]
    stop_words = "the of and to a in is it for with".split()
    clean_texts = [" ".join(rng.choices(stop_words, k=90)) for _ in range(4)]
    # The insults and the password are synthetic test data.
    injected = {
        -1: f"{clean_texts[0]} idiot and moron and scum",
        -2: f"{clean_texts[1]} again",
        -3: clean_texts[1],
        -4: f"{clean_texts[2]} {benchmark_text}",
        -5: f"{clean_texts[3]} password = hunter2hunter2",
        -6: None,
        -7: "",
        -8: "the of and " * 100_000,
    }
    injected_docs = pd.DataFrame(
        [*injected.items(), (-6, None)], columns=["doc_id", "text"]
    )
    stages = run_pipeline_stages(
        spark, pd.concat([docs, injected_docs]).convert_dtypes(), fleets, tmp_path
    )
    *filtered, mix = stages.values()
    dropped_ids = [set(injected) - set(stage.doc_id) for stage in filtered]
    assert dropped_ids == [{-1}, {-1, -2}, {-1, -2, -4}, {-1, -2, -4}]
    assert all(list(stage.columns) == TABLE_COLUMNS["documents"] for stage in filtered)
    assert len(stages["secrets"]) > 0.65 * len(docs)

    masked = stages["secrets"].set_index("doc_id").loc[-5]
    assert (masked.text, masked.n_chars) == (
        f"{clean_texts[3]} password = <SECRET>",
        len(masked.text),
    )
    assert sorted(mix.position) == list(range(1, len(mix) + 1))
    assert (
        0
        <= mix.taken.sum() - 1.5 * stages["secrets"].text.str.split().str.len().sum()
        < 1
    )


def test_extra_columns_pass_through_every_stage(spark, fleets):
    rows = [(-1, "one short text"), (-2, "ONE short text"), (-3, None)]
    docs = documents(spark, rows).selectExpr("*", "string(null) AS source")
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, fleets))
    assert to_multiset(docs.drop("position", "epoch", "taken")) == to_multiset(
        [(*rows[1], *CONFLICTING_COLUMNS, None)] * 2
    )


def test_empty_corpus(spark, fleets, tmp_path):
    empty_docs = pd.read_parquet(f"{fleets}/documents.parquet").convert_dtypes()[:0]
    assert all(
        stage.empty
        for stage in run_pipeline_stages(spark, empty_docs, fleets, tmp_path).values()
    )
