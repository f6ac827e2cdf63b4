"""Config-driven training, so that new files, columns and models need no code changes.

The config is TOML. Columns are matched by their exact CSV header names, in any order::

    [input]
    path = "exports/2025"
    key = "customerID"
    target = "Churn"
    categorical = ["Contract", "PaymentMethod"]
    numeric = ["tenure", "MonthlyCharges"]
    imputed = ["TotalCharges"]
    types = { customerID = "bigint", tenure = "int" }

    [output]
    path = "runs/2025"

    [runs.forest]
    model = "forest"
    trees = 30
    depth = 6
    seed = 1

``input`` also accepts the target's ``positive`` value and ``max_category_values``. The optional
``split`` table accepts ``seed`` and ``train_percent``. Without ``types``, numeric columns are
doubles and the key is a string. Each run accepts the hyperparameters of its model type.
"""

import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.errors import ConfigurationError, InputError
from stayscore.execution import cached, materialize
from stayscore.models.classifiers import Classifier, build_classifier
from stayscore.models.features import FeatureSpec, prepare_examples
from stayscore.models.training import train_classifiers
from stayscore.operators.confusion import (
    FULL_REPORT,
    compute_confusion_matrix,
    report_table,
)
from stayscore.operators.splitting import Holdout, get_test_split, get_train_split
from stayscore.sources import exports
from stayscore.sources.reports import write_report
from stayscore.sources.storage import exists, read_bytes, overwrite_table

PREDICTION_COLUMNS = ("label", "probability", "prediction")
FEATURE_ROLES = ("categorical", "numeric", "imputed")
# Expected type of each setting, grouped by TOML table.
CONFIG_SCHEMA = {
    "input": {
        **dict.fromkeys(("path", "key", "target", "positive"), str),
        **dict.fromkeys(FEATURE_ROLES, list),
        "types": dict,
        "max_category_values": int,
    },
    "split": {"seed": int, "train_percent": int},
    "output": {"path": str},
}
REQUIRED_SETTINGS = (
    ("input", "path"),
    ("input", "key"),
    ("input", "target"),
    ("output", "path"),
)


@dataclass(frozen=True)
class TrainingPlan:
    """A validated training configuration."""

    csv_path: str
    output_dir: str
    layout: exports.ExportLayout
    spec: FeatureSpec
    holdout: Holdout
    runs: Mapping[str, Classifier]


def train_from_config(spark: SparkSession, config_path: str) -> DataFrame:
    """Train every configured run on the same records and return the test predictions.

    Overwrites ``<output>/predictions`` with the predictions and ``<output>/reports/<run>`` with
    each run's eight-row report. Files with missing columns are reported and skipped.
    """
    if not exists(spark, config_path):
        raise InputError(f"there is no configuration file at {config_path}")
    plan = parse_plan(read_bytes(spark, config_path).decode(errors="replace"))
    with (
        exports.open_by_name(spark, plan.csv_path, plan.layout) as parsed_df,
        cached(parsed_df.drop("line_text")) as lines,
    ):
        exports.print_skipped_count(lines, F.col("reason").isNotNull())
        examples = prepare_examples(exports.accepted(lines), plan.spec, plan.holdout)
        models = train_classifiers(get_train_split(examples), plan.spec, plan.runs)
        scored_dfs = [
            model.score(get_test_split(examples)).select(
                F.lit(name).alias("run_name"), *exports.LINE_KEY, *PREDICTION_COLUMNS
            )
            for name, model in models.items()
        ]
        predictions = overwrite_table(
            reduce(DataFrame.union, scored_dfs), f"{plan.output_dir}/predictions"
        )
    for name in plan.runs:
        counts = materialize(
            compute_confusion_matrix(predictions.filter(F.col("run_name") == name))
        )
        write_report(
            report_table(counts, FULL_REPORT), f"{plan.output_dir}/reports/{name}"
        )
    return predictions


def parse_plan(text: str) -> TrainingPlan:
    """Parse and validate a TOML configuration before any data is read."""
    try:
        config = tomllib.loads(text)
    except tomllib.TOMLDecodeError as error:
        raise ConfigurationError(
            f"the configuration is no valid TOML: {error}"
        ) from error
    runs = config.pop("runs", None)
    _validate_settings(config)
    input_config = config["input"]
    columns_by_role = {
        role: [exports.column_name(name) for name in input_config.get(role, [])]
        for role in FEATURE_ROLES
    }
    options = {
        key: input_config[key]
        for key in ("positive", "max_category_values")
        if key in input_config
    }
    spec = FeatureSpec(
        **columns_by_role, target=exports.column_name(input_config["target"]), **options
    )
    holdout = Holdout(
        exports.column_name(input_config["key"]), **config.get("split", {})
    )
    paths = input_config["path"], config["output"]["path"]
    return TrainingPlan(
        *paths, _build_layout(input_config), spec, holdout, _build_classifiers(runs)
    )


def _validate_settings(config: Mapping) -> None:
    for table, settings in config.items():
        if table not in CONFIG_SCHEMA or not isinstance(settings, dict):
            raise ConfigurationError(f"the configuration has no table {table}")
        for name, value in settings.items():
            expected_type = CONFIG_SCHEMA[table].get(name)
            if expected_type is None:
                raise ConfigurationError(f"there is no setting {table}.{name}")
            if type(value) is not expected_type:
                raise ConfigurationError(
                    f"{table}.{name} must be of type {expected_type.__name__}"
                )
            if expected_type is list and not all(
                isinstance(entry, str) for entry in value
            ):
                raise ConfigurationError(f"{table}.{name} must list column names")
    for table, name in REQUIRED_SETTINGS:
        if not config.get(table, {}).get(name):
            raise ConfigurationError(f"the configuration lacks {table}.{name}")


def _build_layout(input_config: Mapping) -> exports.ExportLayout:
    string_columns = [
        input_config["key"],
        input_config["target"],
        *input_config.get("categorical", []),
    ]
    numeric_columns = [
        *input_config.get("numeric", []),
        *input_config.get("imputed", []),
    ]
    types = dict.fromkeys(string_columns, "string") | dict.fromkeys(
        numeric_columns, "double"
    )
    for header, data_type in input_config.get("types", {}).items():
        if header not in types or data_type not in exports.TYPE_WIDENING_ORDER:
            raise ConfigurationError(
                f"input.types.{header} must give a used column one of {exports.TYPE_WIDENING_ORDER}"
            )
        types[header] = data_type
    headers = {exports.column_name(header): header for header in types}
    if len(headers) < len(string_columns) + len(numeric_columns):
        raise ConfigurationError(
            "give each column one role; names must differ in more than case"
        )
    required = map(
        exports.column_name, [input_config["key"], *input_config.get("numeric", [])]
    )
    return exports.ExportLayout(
        types={name: types[header] for name, header in headers.items()},
        required={name: f"bad_{name}" for name in required},
        headers=headers,
    )


def _build_classifiers(runs: object) -> dict[str, Classifier]:
    if not runs or not isinstance(runs, dict):
        raise ConfigurationError(
            "the configuration needs at least one table [runs.<name>]"
        )
    classifiers = {}
    for name, settings in runs.items():
        if not re.fullmatch(r"[^\W_][\w-]*", name):
            raise ConfigurationError(
                f"the run {name!r} needs a name that can be a folder's"
            )
        if not isinstance(settings, dict) or not isinstance(settings.get("model"), str):
            raise ConfigurationError(f"the configuration lacks runs.{name}.model")
        try:
            classifiers[name] = build_classifier(settings.pop("model"), settings)
        except ConfigurationError as error:
            raise ConfigurationError(f"runs.{name}: {error}") from error
    return classifiers
