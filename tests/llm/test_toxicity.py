"""Tests for toxicity features and held-out accuracy. The insults are synthetic test data."""

import threading

import pyarrow as pa
import pytest

from fleetlife.llm.queries import is_held_out, train_toxicity_model
from fleetlife.llm.tables import read_corpus_table
from fleetlife.llm.toxic_features import FEATURE_NAMES, extract_toxicity_features
from fleetlife.llm.toxicity import ToxicityModel, ToxicityTrainer
from fleetlife.runtime import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, to_multiset, documents
from tests.settings import override_spark_conf


@pytest.fixture(scope="module")
def tables(spark, fleets):
    return [read_corpus_table(spark, fleets, name) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def model(tables):
    return train_toxicity_model(*tables)


def test_features_match_hand_computed_values():
    texts = pa.array(["YOU are a st.u.p1d glorpish thing!", None, "idiot", "you 1234"])
    rows = extract_toxicity_features(texts, {"glor*": 9.0})
    toxic, empty, no_pronoun, _ = (
        dict(zip(FEATURE_NAMES, row, strict=True)) for row in rows
    )
    assert (toxic["fair_hits"], toxic["strong_hits"], toxic["obfuscated_hits"]) == (
        2,
        1,
        1,
    )
    assert (
        toxic["second_person_proximity"]
        == toxic["fair_density"]
        == pytest.approx(1 / 3)
    )
    assert toxic["shouted_rate"] == toxic["obfuscation_rate"] == pytest.approx(1 / 6)
    assert toxic["capital_rate"] == toxic["punctuation_rate"] == pytest.approx(3 / 34)
    assert not any(empty.values())
    assert no_pronoun["second_person_proximity"] == 0


def test_held_out_accuracy_and_calibration(tables, model):
    docs, labels = tables
    rows = model.score(docs.filter(is_held_out())).join(labels, "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert sum((row.score - row.toxic) ** 2 for row in rows) <= 0.05 * len(rows)


def test_scores_do_not_depend_on_partitioning(spark, tables, model):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 3}):
        retrained = train_toxicity_model(*(table.repartition(5) for table in tables))
    assert_same_rows(
        *(m.score(tables[0]).select("doc_id", "score") for m in (retrained, model))
    )


def test_save_load_round_trip_preserves_scores(spark, tables, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = ToxicityModel.load(spark, str(tmp_path))
    assert to_multiset(loaded.score(tables[0])) == to_multiset(model.score(tables[0]))


def test_handles_edge_case_rows(spark, model):
    toxic_row = (5, "the idiot and the moron of the stupid scum " + "and the of " * 20)
    clean_rows = [(1, None), (1, None), (None, ""), (3, "and the of " * 200_000)]
    docs = documents(spark, [*clean_rows, toxic_row])
    assert all(
        0 <= row.score <= 1 for row in model.score(docs).select("score").collect()
    )
    assert to_multiset(model.drop_toxic(docs)) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    )
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1), (9, 1)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs = documents(spark, [(1, "fine"), (2, "idiot")])
    model = ToxicityTrainer().fit(
        docs, create_local_df(spark, labels, "doc_id bigint, toxic int")
    )
    assert to_multiset(model.score(docs).select("score", "predicted")) == to_multiset(
        [(0.0, 0)] * 2
    )


def test_model_trained_without_clean_examples_drops_nothing(spark):
    docs = documents(
        spark, [(doc_id, f"harmless text {doc_id}") for doc_id in range(50)]
    )
    model = ToxicityTrainer().fit(
        docs, create_local_df(spark, [(1, 1)], "doc_id bigint, toxic int")
    )
    assert model.drop_toxic(docs).count() == 50


def test_trees_are_fitted_sequentially(tables, monkeypatch):
    threads = []
    original_trees = ToxicityTrainer._trees

    def spy_trees(*args):
        threads.append(threading.current_thread())
        return original_trees(*args)

    monkeypatch.setattr(ToxicityTrainer, "_trees", spy_trees)
    ToxicityTrainer(n_trees=1).fit(*tables)
    assert threads == [threading.current_thread()] * 5
