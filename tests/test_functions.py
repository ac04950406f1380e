"""Test column classification, remaining useful life (RUL) expressions, metrics and splits."""

import math

import pytest
from pyspark.sql.functions import col

from fleetlife import schema
from fleetlife.functions.life import clip_rul, assign_horizon
from fleetlife.operators import evaluation, sampling
from fleetlife.runtime import create_local_df
from tests.comparing import to_sorted_tuples


def test_classifies_columns_by_name():
    columns = [
        "RUL",
        "sensor_2_lag_1",
        "engine_id",
        "Sensor_2",
        "operational_setting_1",
        "note",
    ]
    assert schema.get_sensor_columns(columns) == ["Sensor_2"]
    assert schema.get_feature_columns(columns) == [columns[4], columns[3], columns[1]]


def test_rul_clipping_and_horizon_boundaries(spark):
    rul_df = create_local_df(
        spark, [(n,) for n in (None, 0, 1, 50, 51, 126, 151)], "rul bigint"
    )
    rul = col("rul")
    result_df = rul_df.withColumns(
        {
            "cap": clip_rul(rul),
            "open": assign_horizon(rul),
            "closed": assign_horizon(rul, include_lowest=True),
        }
    )
    assert to_sorted_tuples(result_df, *result_df.columns) == [
        (None, None, None, None),
        (0, 0, None, "0-50"),
        (1, 1, "0-50", "0-50"),
        (50, 50, "0-50", "0-50"),
        (51, 51, "50-100", "50-100"),
        (126, 125, "100-150", "100-150"),
        (151, 125, None, None),
    ]


def test_metrics_match_hand_computed_values(spark):
    pairs = [(0, 10), (50, 37), (100, 100), (125, 112)]
    scores = evaluation.metrics(
        create_local_df(spark, pairs, "actual int, predicted double"), by=[]
    )
    assert tuple(scores.first()) == pytest.approx(
        (4, 9, 10.464225, 0.952488, 3 * (math.e - 1))
    )


def test_r2_is_null_for_constant_target_regardless_of_partitioning(spark):
    df = spark.range(0, 40_000, 1, 997).selectExpr(
        "int(sqrt(id)) AS actual", "1D AS predicted"
    )
    assert evaluation.metrics(df, by=["actual"]).filter("r2 IS NOT NULL").count() == 0


@pytest.mark.parametrize("n_engines, sizes", [(100, [70, 15, 15]), (90, [62, 14, 14])])
def test_split_sizes(spark, n_engines, sizes):
    engines = spark.range(n_engines).selectExpr("'a' AS dataset", "id AS engine_id")
    counts = dict(
        sampling.assign_splits(engines).groupBy("split_name").count().collect()
    )
    assert [counts[name] for name in sampling.SPLITS] == sizes
