"""Command-line interface for running a full study or a single stage on stored input."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from cytolake.config import (
    AnnotationConfig,
    PreprocessConfig,
    config_from_dict,
    read_settings,
)
from cytolake.plans.annotate import annotate
from cytolake.plans.compare import build_metadata_report, pseudobulk
from cytolake.plans.explore import menu_points, menu_table
from cytolake.plans.export import export_matrix_market
from cytolake.plans.feature_store import feature_values
from cytolake.plans.mapping import map_inputs
from cytolake.plans.markers import DEFAULT_MARKERS, export_markers
from cytolake.plans.merge import merge_inputs
from cytolake.plans.preprocess import preprocess
from cytolake.plans.publish import DEFAULT_PANEL, publish_reports
from cytolake.plans.results import LATEST
from cytolake.plans.run_changes import DEFAULT_CLUSTERING, compare_runs
from cytolake.plans.study import STAGES, run_study
from cytolake.plans.subtypes import find_subtypes
from cytolake.session import get_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cytolake", description="Single-cell RNA and protein analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_stage(name: str, summary: str, output_help: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument("input", nargs="+" if name == "merge" else None)
        subparser.add_argument("-o", "--output", required=True, help=output_help)
        return subparser

    run_parser = subparsers.add_parser("run", help="run all stages of a study")
    run_parser.add_argument("config", help="YAML or JSON configuration file")
    run_parser.add_argument(
        "--resume",
        nargs="?",
        const=LATEST,
        metavar="RUN",
        help="continue a run, by default the latest",
    )
    run_parser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )

    add_stage("merge", "merge input files", "dataset folder").add_argument(
        "--modalities", nargs="+"
    )
    preprocess_parser = add_stage(
        "preprocess", "filter, embed and cluster a merged dataset", "dataset folder"
    )
    preprocess_parser.add_argument(
        "--config", help="file whose section 'preprocessing' is used"
    )
    annotate_parser = add_stage("annotate", "label a dataset's cells", "dataset folder")
    annotate_parser.add_argument("--model-dir", required=True)
    annotate_parser.add_argument("--models", nargs="+", required=True)
    annotate_parser.add_argument(
        "--majority-voting", action=argparse.BooleanOptionalAction, default=True
    )
    add_stage("markers", "export cluster markers", "CSV file").add_argument(
        "--top-n", type=int, default=DEFAULT_MARKERS
    )
    add_stage(
        "export",
        "write raw counts as a MatrixMarket folder per input file",
        "new folder",
    )
    pseudobulk_parser = add_stage(
        "pseudobulk", "sum raw counts per sample and predicted type", "dataset folder"
    )
    pseudobulk_parser.add_argument("--model", required=True)
    compare_parser = add_stage(
        "compare", "report cell types and depth by cell columns", "new Parquet folder"
    )
    compare_parser.add_argument("--by", nargs="+", required=True, metavar="COLUMN")
    subtypes_parser = add_stage(
        "subtypes", "cluster each predicted cell type on its own", "dataset folder"
    )
    subtypes_parser.add_argument("--model", required=True)
    map_parser = add_stage(
        "map", "place new input files in a preprocessed dataset", "dataset folder"
    )
    map_parser.add_argument("--new", nargs="+", required=True, metavar="INPUT")
    changes_parser = add_stage(
        "changes",
        "compare a results folder's run with an earlier one",
        "dataset folder",
    )
    changes_parser.add_argument(
        "--since", required=True, metavar="RUN", help="the earlier run's name or path"
    )
    changes_parser.add_argument("--run", default=LATEST)
    changes_parser.add_argument("--clustering", default=DEFAULT_CLUSTERING)

    def add_view(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument("results_dir")
        subparser.add_argument("--run", default=LATEST)
        return subparser

    add_view("options", "list what a finished run offers its reports")
    points_parser = add_view("points", "write a finished run's coloured plot points")
    points_parser.add_argument(
        "--by", nargs="+", default=(), metavar="CHOICE", help="by default, every choice"
    )
    points_parser.add_argument(
        "-o", "--output", required=True, help="new Parquet folder"
    )
    feature_parser = add_view(
        "feature", "write one gene's or protein's level at a finished run's plot points"
    )
    feature_parser.add_argument("name")
    feature_parser.add_argument("--modality", default="rna")
    feature_parser.add_argument(
        "-o", "--output", required=True, help="new Parquet folder"
    )
    report_parser = add_view("report", "write a finished run's report tables")
    report_parser.add_argument(
        "--panel", nargs="+", default=DEFAULT_PANEL, metavar="GENE"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cytolake").setLevel(logging.INFO)
    spark = get_session()
    match args.command:
        case "run":
            print(run_study(spark, args.config, resume=args.resume, until=args.until))
        case "merge":
            merge_inputs(spark, args.input, args.output, args.modalities)
        case "preprocess":
            settings = (
                read_settings(spark, args.config).get("preprocessing")
                if args.config
                else None
            )
            preprocess(
                spark,
                args.input,
                args.output,
                config_from_dict(PreprocessConfig, settings),
            )
        case "annotate":
            config = AnnotationConfig(args.model_dir, args.models, args.majority_voting)
            annotate(spark, args.input, args.output, config)
        case "markers":
            export_markers(spark, args.input, args.output, args.top_n)
        case "export":
            print(*export_matrix_market(spark, args.input, args.output), sep="\n")
        case "pseudobulk":
            pseudobulk(spark, args.input, args.output, args.model)
        case "compare":
            build_metadata_report(spark, args.input, args.by).write.parquet(args.output)
        case "subtypes":
            find_subtypes(spark, args.input, args.output, args.model)
        case "map":
            map_inputs(spark, args.input, args.new, args.output)
        case "changes":
            compare_runs(
                spark,
                args.input,
                args.input,
                args.output,
                args.clustering,
                args.since,
                args.run,
            )
        case "feature":
            feature_values(
                spark, args.results_dir, args.modality, args.name, args.run
            ).write.parquet(args.output)
        case "options":
            print(
                menu_table(spark, args.results_dir, args.run)
                .toPandas()
                .to_string(index=False)
            )
        case "points":
            menu_points(spark, args.results_dir, args.by, args.run).write.parquet(
                args.output
            )
        case "report":
            print(publish_reports(spark, args.results_dir, args.run, args.panel).path)


if __name__ == "__main__":
    main()
