"""Command-line entry point. Run `python -m fleetlife`, or pass this file to `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlife.plans import interchange, loading
from fleetlife.plans.refresh import describe_layer, refresh_layers
from fleetlife.queries.catalog import discover_analyses
from fleetlife.sources.layers import Layer
from fleetlife.sources.store import VersionedTable
from fleetlife.sources.text_files import FILE_SPLITS

_EXPORTERS = {"silver": interchange.export_silver, "gold": interchange.export_gold}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:31}{analysis.__doc__}"
                for name, analysis in discover_analyses().items()
            )
        )
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetlife").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("fleetlife").config(
        "spark.ui.enabled", False
    )
    options.job(builder.getOrCreate(), options).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fleetlife", description="Remaining-useful-life analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the analyses")

    run_parser = subparsers.add_parser(
        "run", help="run one analysis on a folder of tables"
    )
    run_parser.add_argument("analysis", choices=discover_analyses(), metavar="analysis")
    run_parser.add_argument("tables", help="the folder of the input tables")
    run_parser.add_argument(
        "--output", help="where to store the result and all that the analysis writes"
    )
    run_parser.set_defaults(job=_run_command)

    load_parser = subparsers.add_parser("load", help="parse and label raw text files")
    load_parser.add_argument("raw", help="the folder of the text files")
    load_parser.add_argument(
        "output", help="where to store the cycles and the rejected lines"
    )
    load_parser.add_argument("--split", choices=FILE_SPLITS, default="train")
    load_parser.add_argument(
        "--dataset", action="append", help="load only this one; may be repeated"
    )
    load_parser.set_defaults(job=_load_command)

    refresh_parser = subparsers.add_parser(
        "refresh", help="bring silver and gold up to date with raw files"
    )
    for layer in ("raw", "silver", "gold"):
        refresh_parser.add_argument(layer, help=f"the folder of the {layer} layer")
    refresh_parser.set_defaults(job=_refresh_command)

    export_parser = subparsers.add_parser(
        "export", help="hand a stored layer on as CSV"
    )
    export_parser.add_argument("layer", choices=_EXPORTERS)
    export_parser.add_argument("stored", help="the folder of the layer")
    export_parser.add_argument("output", help="where to put one CSV folder per dataset")
    export_parser.set_defaults(job=_export_command)
    return parser


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    analysis = discover_analyses()[options.analysis]
    if options.output is None:
        return analysis(spark, options.tables)
    accepts_output = "output" in inspect.signature(analysis).parameters
    result_df = analysis(
        spark, options.tables, **({"output": options.output} if accepts_output else {})
    )
    result_table = VersionedTable(spark, f"{options.output}/{options.analysis}")
    result_table.overwrite(result_df)
    print("The result is in", *result_table.folders())
    return result_table.read()


def _load_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    layer = loading.load_folder(
        spark, options.raw, options.split, options.output, options.dataset
    )
    return loading.build_load_report(layer)


def _refresh_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return refresh_layers(spark, options.raw, options.silver, options.gold)


def _export_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    layer = Layer(spark, options.stored)
    _EXPORTERS[options.layer](layer, options.output)
    return describe_layer(layer, options.layer)


if __name__ == "__main__":
    main()
