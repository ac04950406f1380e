"""Helpers for temporarily overriding the Spark session config."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from fleetlife.runtime import MAX_BROADCAST_ROWS, SEGMENT_CYCLES, SLICE_ROWS

# Config overrides per dataset fixture. Low limits force the large-input plans on the tiny dataset.
LIMIT_OVERRIDES = {
    "awkward": {
        SEGMENT_CYCLES.setting: 8,
        SLICE_ROWS.setting: 40,
        MAX_BROADCAST_ROWS.setting: 1,
    },
    "fleets": {},
}


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
