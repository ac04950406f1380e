"""Resumable job that refreshes the silver and gold layers from raw files."""

import json
import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, try_sum

from fleetlife.operators.cleaning import CleaningRules
from fleetlife.operators.featurizer import FeatureRecipe
from fleetlife.plans.gold import build_gold_table
from fleetlife.plans.loading import load_dataset
from fleetlife.plans.silver import build_silver
from fleetlife.runtime import (
    run_concurrently,
    create_local_df,
    temp_storage_scope,
    union_all,
)
from fleetlife.schema import DATASET_COL, ENGINE_COL, get_feature_columns
from fleetlife.sources import files, text_files
from fleetlife.sources.layers import Layer
from fleetlife.sources.store import VersionedTable

_log = logging.getLogger(__name__)


def refresh_layers(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    gold_path: str,
    rules: CleaningRules = CleaningRules(),
    recipe: FeatureRecipe = FeatureRecipe(),
) -> DataFrame:
    """Refresh silver and gold from the raw training files, and return a summary of their tables.

    Each table stores a fingerprint of its input and parameters, and is rebuilt only if it is
    incomplete or the fingerprint has changed. Rejected lines go to the layer `{silver}/_rejected`.
    Tables whose source file is missing or has no valid lines are left unchanged and omitted from
    the summary.
    """
    silver = Layer(spark, silver_path)
    gold = Layer(spark, gold_path)
    quarantine = Layer(spark, f"{silver_path}/_rejected")

    def refresh_dataset(dataset: str) -> bool:
        source_files = files.entries(
            spark, f"{raw_path}/{text_files.get_telemetry_file_name(dataset, 'train')}"
        )
        fingerprint = json.dumps([source_files, asdict(rules)])
        if not _is_up_to_date(silver.table(dataset), fingerprint):
            with temp_storage_scope(spark):
                loaded = load_dataset(spark, raw_path, dataset, "train")
                quarantine.table(dataset).overwrite(loaded.rejected)
                if loaded.report.n_records == 0:
                    _log.warning(
                        "%s has no usable line; its tables stay as they are", dataset
                    )
                    return False
                build_silver(loaded.cycles, silver_path, rules, origin=fingerprint)

        fingerprint = json.dumps(
            [fingerprint, silver.table(dataset).version(), asdict(recipe)]
        )
        if not _is_up_to_date(gold.table(dataset), fingerprint):
            build_gold_table(silver, gold, dataset, recipe, origin=fingerprint)
        return True

    results = run_concurrently(
        spark, refresh_dataset, text_files.list_datasets(spark, raw_path, "train")
    )
    current_datasets = [
        dataset for dataset, is_current in results.items() if is_current
    ]
    layers = {
        "silver": replace(silver, only=current_datasets),
        "gold": replace(gold, only=current_datasets),
    }
    return union_all(describe_layer(layer, name) for name, layer in layers.items())


def describe_layer(layer: Layer, name: str) -> DataFrame:
    """Return each table's row count, engine count, `rul` sum (a checksum) and feature columns."""
    feature_names_df = create_local_df(
        layer.spark,
        [
            (d, name, get_feature_columns(layer.table(d).read().columns))
            for d in layer.datasets()
        ],
        "dataset string, layer string, feature_names array<string>",
    )
    return (
        layer.read_all("dataset string, engine_id bigint, rul bigint")
        .groupBy(DATASET_COL)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(ENGINE_COL).alias("n_engines"),
            try_sum("rul").alias("rul_sum"),
        )
        .join(feature_names_df, DATASET_COL)
        .select(DATASET_COL, "layer", "n_rows", "n_engines", "rul_sum", "feature_names")
    )


def _is_up_to_date(table: VersionedTable, fingerprint: str) -> bool:
    return table.exists() and table.facts().get("origin") == fingerprint
