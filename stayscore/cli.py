"""Command-line interface. Arguments can also be read from a file passed as ``@file``."""

import argparse
import json
import shlex
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stayscore import jobs
from stayscore.errors import ConfigurationError, StayscoreError
from stayscore.models.classifiers import FAMILIES, build_classifier
from stayscore.models.features import COMPACT_FEATURES, FULL_FEATURES, FeatureSpec
from stayscore.operators.splitting import Holdout
from stayscore.plans.churn_reports import (
    ACCOUNT_HOLDOUT,
    report_on_csv,
    report_on_table,
)
from stayscore.plans.configured import train_from_config
from stayscore.plans.intake import load_csv
from stayscore.plans.modelling import (
    publish_full_model,
    score_csv,
    score_with_published_model,
)
from stayscore.session import build_session
from stayscore.sources.exports import CUSTOMER_EXPORT
from stayscore.sources.storage import overwrite_table
from stayscore.streaming import runner
from stayscore.streaming.export_intake import start_csv_intake


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        """Split a line of an argument file using shell quoting and comment rules."""
        return shlex.split(arg_line, comments=True)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in jobs.all_jobs().items():
            print(f"{name:<29}{jobs.get_job_description(job)}")
        return 0
    try:
        args.run(spark or build_session(args.local_cores), args)
    except StayscoreError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="stayscore", description=__doc__, fromfile_prefix_chars="@")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparser = subparsers.add_parser(
        "report-csv", help="train on CSV files and write the full report"
    )
    subparser.add_argument("csv_path")
    subparser.add_argument("report_dir")
    subparser.add_argument(
        "--infer", action="store_true", help="take names and types from the files"
    )
    _add_model_options(subparser, FULL_FEATURES, Holdout())
    subparser.set_defaults(run=_run_report_csv)

    subparser = subparsers.add_parser(
        "report-table", help="train on a table and write a short report"
    )
    subparser.add_argument("table_path")
    subparser.add_argument("report_dir")
    _add_model_options(subparser, COMPACT_FEATURES, ACCOUNT_HOLDOUT)
    subparser.set_defaults(run=_run_report_table)

    subparser = subparsers.add_parser(
        "train", help="train and test the runs of a configuration file"
    )
    subparser.add_argument("config_path")
    subparser.set_defaults(run=_run_train)

    subparser = subparsers.add_parser(
        "publish", help="fit a model on a whole table and publish it"
    )
    subparser.add_argument("table_path")
    subparser.add_argument("model_dir")
    subparser.set_defaults(run=_run_publish)

    subparser = subparsers.add_parser(
        "load-csv", help="load CSV files into a table and a quarantine"
    )
    subparser.add_argument("csv_path")
    subparser.add_argument("output_dir")
    subparser.set_defaults(run=_run_load_csv)

    subparser = subparsers.add_parser(
        "watch-csv", help="load the CSV files that are new in a folder"
    )
    subparser.add_argument("csv_dir")
    subparser.add_argument("output_dir")
    subparser.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    subparser.set_defaults(run=_run_watch_csv)

    subparser = subparsers.add_parser(
        "score", help="score a table with the newest published model"
    )
    subparser.add_argument("table_path")
    subparser.add_argument("model_dir")
    subparser.add_argument("output_dir")
    subparser.add_argument(
        "--key", default="customer_id", help="the column that identifies a row"
    )
    subparser.set_defaults(run=_run_score)

    subparser = subparsers.add_parser(
        "score-csv", help="score CSV files, finding columns by name"
    )
    subparser.add_argument("csv_path")
    subparser.add_argument("model_dir")
    subparser.add_argument("output_dir")
    subparser.add_argument(
        "--key", default="customer_id", help="the column that identifies a row"
    )
    subparser.set_defaults(run=_run_score_csv)

    subparser = subparsers.add_parser("run", help="run a job on a folder of tables")
    subparser.add_argument("job", choices=jobs.all_jobs(), metavar="job")
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "options", nargs="*", metavar="name=value", help="parameters of the job"
    )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="store the result instead of showing it"
    )
    subparser.set_defaults(run=_run_job)

    subparsers.add_parser("list", help="list the jobs that 'run' knows")
    return parser


def _add_model_options(
    parser: argparse.ArgumentParser, spec: FeatureSpec, holdout: Holdout
) -> None:
    for role in ("categorical", "numeric", "imputed"):
        parser.add_argument(
            f"--{role}", nargs="*", default=getattr(spec, role), metavar="COLUMN"
        )
    parser.add_argument("--target", default=spec.target, help="the column to predict")
    parser.add_argument(
        "--positive", default=spec.positive, help="its value for leavers"
    )
    parser.add_argument("--model", choices=FAMILIES, default="logistic")
    parser.add_argument(
        "--set",
        nargs="*",
        default=[],
        metavar="name=value",
        help="such as trees=50 depth=6 seed=1",
    )
    parser.add_argument(
        "--max-category-values", type=int, default=spec.max_category_values
    )
    parser.add_argument(
        "--key", default=holdout.key, help="the column that decides the split"
    )
    parser.add_argument(
        "--random-split", action="store_true", help="split rows without a key"
    )
    parser.add_argument("--seed", type=int, default=holdout.seed)
    parser.add_argument("--train-percent", type=int, default=holdout.train_percent)


def _model_options(args: argparse.Namespace) -> dict:
    feature_groups = args.categorical, args.numeric, args.imputed
    spec = FeatureSpec(
        *feature_groups, args.target, args.positive, args.max_category_values
    )
    classifier = build_classifier(args.model, dict(map(_parse_option, args.set)))
    holdout = Holdout(
        None if args.random_split else args.key, args.seed, args.train_percent
    )
    return {"spec": spec, "holdout": holdout, "classifier": classifier}


def _run_report_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = None if args.infer else CUSTOMER_EXPORT
    report_on_csv(
        spark, args.csv_path, args.report_dir, layout=layout, **_model_options(args)
    )


def _run_report_table(spark: SparkSession, args: argparse.Namespace) -> None:
    report_on_table(spark, args.table_path, args.report_dir, **_model_options(args))


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"Stored {train_from_config(spark, args.config_path).count()} test predictions"
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    model = publish_full_model(spark, args.table_path, args.model_dir)
    print(f"Published a model of {model.encoding.training_rows} records")


def _run_load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"Loaded {load_csv(spark, args.csv_path, args.output_dir).count()} records")


def _run_watch_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    runner.await_termination(
        start_csv_intake(spark, args.csv_dir, args.output_dir, args.every)
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    scores_df = score_with_published_model(
        spark, args.table_path, args.model_dir, args.output_dir, args.key
    )
    print(f"Scored {scores_df.count()} records")


def _run_score_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    scores_df = score_csv(
        spark, args.model_dir, args.csv_path, args.output_dir, args.key
    )
    print(f"Scored {scores_df.count()} records")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = jobs.all_jobs()[args.job]
    job_kwargs = dict(map(_parse_option, args.options))
    if unknown_options := sorted(job_kwargs.keys() - set(jobs.options(job))):
        valid_options = ", ".join(jobs.options(job)) or "none"
        raise ConfigurationError(
            f"{args.job} has no parameter {unknown_options[0]}; it has {valid_options}"
        )
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        overwrite_table(result_df, args.save)
    else:
        result_df.show(truncate=False)


def _parse_option(option: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, _, raw_value = option.partition("=")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value
