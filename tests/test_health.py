"""Test that the health index storage layout lets downstream steps skip unneeded data."""

from fleetlife.models import health
from fleetlife.runtime import create_local_df
from fleetlife.sources.tables import CYCLE_KEY_SCHEMA


def test_long_history_filter_is_pushed_down(spark):
    rows = [("a", 1, cycle, 1.0) for cycle in (1, 2, 5000)]
    terms = health._terms(
        create_local_df(spark, rows, f"{CYCLE_KEY_SCHEMA}, sensor_1 double"), {}
    )
    plan = terms._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(time_cycles,-4095)" in plan and terms.count() == 3
