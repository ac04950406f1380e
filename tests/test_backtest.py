"""Test the backtest against brute-force pairwise scoring of the three survival models."""

import numpy as np
import pandas as pd

from fleetlife.queries import lives
from fleetlife.queries.definitions import load_analysis_sql
from fleetlife.schema import ENGINE_KEY
from fleetlife.sources.store import VersionedTable
from tests.comparing import assert_same_rows, run_sql

FORECAST_KEY = ["dataset", "model_name", "horizon_cycles"]


def scores(df: pd.DataFrame) -> tuple:
    failed = (df.truth_rul <= df.horizon_cycles).to_numpy()
    rounded_p = df.p.round(9).to_numpy()
    pair_scores = (np.sign(rounded_p[failed, None] - rounded_p[~failed]) + 1) / 2
    concordance = pair_scores.mean() if pair_scores.size else np.nan
    return (
        len(df),
        failed.sum(),
        df.p.mean(),
        ((df.p - failed) ** 2).mean(),
        concordance,
    )


def test_forecasts_are_scored_against_ground_truth(spark, folder, tmp_path):
    kaplan_meier = run_sql(
        load_analysis_sql("failure_probabilities"), folder
    ).to_pandas()
    weibull = kaplan_meier.merge(
        lives.weibull_lifetime_fit(spark, folder).toPandas().dropna()
    )
    cum_hazard_now, cum_hazard_at_horizon = (
        (age / weibull.weibull_scale) ** weibull.weibull_shape
        for age in (weibull.age, weibull.age + weibull.horizon_cycles)
    )
    cox = (
        lives.cox_engine_survival(spark, folder)
        .where("horizon_cycles % 50 = 0")
        .toPandas()
    )
    forecasts = pd.concat(
        [
            kaplan_meier.assign(model_name="kaplan_meier", p=kaplan_meier.p_failure),
            weibull.assign(
                model_name="weibull",
                p=1 - np.exp(cum_hazard_now - cum_hazard_at_horizon),
            ),
            cox.assign(model_name="cox", p=1 - cox.survival),
        ]
    )
    ground_truth_sql = f"""
        SELECT dataset, engine_id, truth_rul FROM ({load_analysis_sql("align_truth")})
        WHERE truth_rul IS NOT NULL AND last_cycle > 0
            AND dataset IN (SELECT dataset FROM train_cycles)
    """
    labeled = forecasts.merge(
        run_sql(ground_truth_sql, folder).to_pandas(), on=ENGINE_KEY
    )
    expected = [(*key, *scores(group)) for key, group in labeled.groupby(FORECAST_KEY)]

    actual = lives.survival_backtest(spark, folder, str(tmp_path))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-6)
    assert (
        VersionedTable(spark, f"{tmp_path}/outcomes").read().count() == len(labeled) > 0
    )
