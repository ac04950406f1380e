"""Profiling job that writes the source tables for the exploratory charts."""

from pyspark.sql import DataFrame

from fleetlife.operators import profiling, quality
from fleetlife.operators.engines import get_engine_sizes
from fleetlife.operators.histograms import column_histograms
from fleetlife.operators.labels import label_failed
from fleetlife.operators.scaling import fit_ranges
from fleetlife.runtime import cached, checkpoint, run_concurrently
from fleetlife.schema import CYCLE_COL, ENGINE_KEY, get_reading_columns
from fleetlife.sources.store import VersionedTable


def profile_telemetry(
    cycles: DataFrame, output: str, engine_id: int | None = None
) -> dict[str, VersionedTable]:
    """Profile failed-engine telemetry, write each table to `{output}/{name}` and return them by name.

    `engine_id` selects the engine for the trajectory table; defaults to each dataset's lowest ID.
    """
    spark = cycles.sparkSession
    reading_cols = get_reading_columns(cycles.columns)
    with cached(label_failed(cycles)) as labelled:
        distribution = profiling.sensor_distribution(labelled)
        engine_sizes = checkpoint(get_engine_sizes(labelled))
        failures = engine_sizes.selectExpr(*ENGINE_KEY, f"lifetime AS {CYCLE_COL}")
        # These stats and the invalid reading counts include duplicates, so they use the raw input.
        input_stats = checkpoint(
            fit_ranges(
                cycles, reading_cols, also=quality.delivery_count_aggregates(cycles)
            )
        )
        builders = {
            "readings_against_life": lambda: profiling.readings_against_life(
                labelled, failures=failures
            ),
            "reading_histograms": lambda: column_histograms(labelled, input_stats),
            "label_histograms": lambda: profiling.label_histograms(labelled),
            "lifetime_histogram": lambda: profiling.lifetime_histogram(failures),
            "response_to_settings": lambda: profiling.response_to_settings(labelled),
            "lifecycle_means": lambda: profiling.lifecycle_means(labelled),
            "sensor_correlations": lambda: profiling.sensor_correlations(labelled),
            "wear_trends": lambda: profiling.wear_trends(labelled),
            "trajectory": lambda: profiling.get_engine_trajectory(
                labelled, engine_id, failures
            ),
            "shapes": lambda: quality.dataset_shapes(cycles, engine_sizes, input_stats),
            "invalid_readings": lambda: quality.invalid_readings(cycles, engine_sizes),
            "sensor_statistics": distribution.describe,
            "sensor_box_plots": distribution.box_plot,
        }
        tables = {name: VersionedTable(spark, f"{output}/{name}") for name in builders}
        run_concurrently(
            spark, lambda name: tables[name].overwrite(builders[name]()), builders
        )
    return tables
