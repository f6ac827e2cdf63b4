"""Training models on the customer table and publishing their weights and scores."""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.errors import InputError
from stayscore.execution import cached, run_concurrently, create_local_dataframe
from stayscore.functions.risk import is_month_to_month, label
from stayscore.models import classifiers
from stayscore.models.classifiers import Classifier, Logistic
from stayscore.models.features import (
    FULL_FEATURES,
    prepare_examples,
    filter_usable_records,
)
from stayscore.models.grouped import fit_per_group
from stayscore.models.training import ChurnModel, train
from stayscore.operators.changes import apply_changes
from stayscore.operators.splitting import get_test_split, get_train_split
from stayscore.sources import exports
from stayscore.sources.storage import (
    VersionedDirectory,
    new_scratch_path,
    overwrite_table,
)
from stayscore.sources.tables import (
    TableSource,
    open_table,
    read_table,
    require_columns,
)

SCORE_COLUMNS = ("probability", "prediction")


def train_and_score_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the full logistic model and publish it with its holdout predictions."""
    model, predictions = _train_and_test(spark, data_dir)
    return _publish(model, predictions, output_dir or new_scratch_path(spark, "model"))


def refit_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the periodic refresh: apply the change feed, retrain, rescore and publish."""
    customers = apply_changes(
        read_table(spark, data_dir, "subscribers").drop("market_id", "notes"),
        read_table(spark, data_dir, "subscriber_updates").drop("market_id", "notes"),
    )
    with cached(prepare_examples(customers)) as examples:
        model = train(get_train_split(examples))
        scores = model.score(examples).select(
            "customer_id", "split", "label", "probability"
        )
        return _publish(model, scores, output_dir or new_scratch_path(spark, "model"))


def load_published_model(spark: SparkSession, model_dir: str) -> ChurnModel:
    """Load the latest committed model that a training job published to ``model_dir``."""
    model_path = f"{_get_latest_version_dir(spark, model_dir)}/model"
    try:
        return ChurnModel.load(model_path)
    except (PySparkException, Py4JJavaError, ValueError) as error:
        raise InputError(f"cannot read the model at {model_path}") from error


def read_published_scores(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the scores published with the model that :func:`load_published_model` returns."""
    return open_table(spark, f"{_get_latest_version_dir(spark, model_dir)}/scores")


def score_with_published_model(
    spark: SparkSession, table: TableSource, model_dir: str, output_dir: str, key: str
) -> DataFrame:
    """Score a table's usable records with the latest published model and write the scores."""
    model = load_published_model(spark, model_dir)
    records = open_table(spark, table)
    require_columns(records, [key])
    scores = model.score(filter_usable_records(records, model.encoding.spec)).select(
        key, *SCORE_COLUMNS
    )
    return overwrite_table(scores, output_dir)


def publish_full_model(
    spark: SparkSession, table: TableSource, model_dir: str
) -> ChurnModel:
    """Train the logistic model on all usable customers, with no holdout, and publish it."""
    model = train(
        filter_usable_records(open_table(spark, table)).withColumn("label", label())
    )
    with VersionedDirectory(spark, model_dir).publish() as version_dir:
        model.save(f"{version_dir}/model")
    return model


def score_csv(
    spark: SparkSession,
    model_dir: str,
    csv_path: str,
    output_dir: str,
    key: str = "customer_id",
) -> DataFrame:
    """Score CSV files with the latest published model and overwrite the table at ``output_dir``.

    No training is done. Model columns are matched by name against each file's header, ignoring case
    and underscores; a file with a missing column is reported and skipped. Malformed lines and lines
    missing the key or a required numeric value are counted and skipped. ``all_seen`` is false for a
    record with a categorical value that is null or was not seen in training.
    """
    model = load_published_model(spark, model_dir)
    spec = model.encoding.spec
    known_types = exports.CUSTOMER_EXPORT.types
    layout = exports.ExportLayout(
        types={key: known_types.get(key, "string")}
        | dict.fromkeys(spec.categorical, "string")
        | {
            name: known_types.get(name, "double")
            for name in (*spec.numeric, *spec.imputed)
        },
        required={name: f"bad_{name}" for name in (key, *spec.numeric)},
    )
    with (
        exports.open_by_name(spark, csv_path, layout) as parsed,
        cached(parsed.drop("line_text")) as lines,
    ):
        exports.print_skipped_count(lines, F.col("reason").isNotNull())
        scores = model.score(filter_usable_records(exports.accepted(lines), spec))
        all_seen = model.encoding.all_seen().alias("all_seen")
        columns = [*exports.LINE_KEY, key, all_seen, *SCORE_COLUMNS]
        return overwrite_table(scores.select(*columns), output_dir)


def random_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    trees: int = classifiers.FOREST_TREES,
    depth: int = classifiers.FOREST_DEPTH,
    seed: int = classifiers.TREE_SEED,
) -> DataFrame:
    """Train a random forest instead of the logistic model and score the holdout set."""
    return _train_and_test(
        spark, data_dir, classifiers.random_forest(trees, depth, seed)
    )[1]


def boosted_trees_holdout(
    spark: SparkSession,
    data_dir: str,
    trees: int = classifiers.BOOSTED_TREES,
    depth: int = classifiers.BOOSTED_DEPTH,
    seed: int = classifiers.TREE_SEED,
    step: float = classifiers.BOOSTING_STEP,
) -> DataFrame:
    """Train gradient-boosted trees instead of the logistic model and score the holdout set."""
    return _train_and_test(
        spark, data_dir, classifiers.boosted_trees(trees, depth, seed, step)
    )[1]


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unregularised logistic model to convergence and list its weights by feature.

    A column's one-hot indicators are collinear with the intercept, so only compare weights within
    the same column.
    """
    model = train(get_train_split(_load_examples(spark, data_dir)))
    iterations, converged = model.convergence
    print(
        f"The fit {'converged' if converged else 'did not converge'} in {iterations} iterations"
    )
    return _build_weight_table(spark, model)


def elastic_net_weights(
    spark: SparkSession, data_dir: str, strength: float = 0.01, l1_share: float = 0.5
) -> DataFrame:
    """Fit an elastic net logistic model, which zeroes out weak features, and list all weights."""
    training = get_train_split(_load_examples(spark, data_dir))
    model = train(training, FULL_FEATURES, Logistic(strength, l1_share))
    return _build_weight_table(spark, model).drop("training_rows")


def market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the three-term baseline model for each market with both churned and retained customers.

    Light L2 regularisation keeps the weights finite for small markets.
    """
    customers = filter_usable_records(
        read_table(spark, data_dir, "subscribers")
    ).withColumn("label", label())
    terms = {
        "contract_weight": is_month_to_month(),
        "tenure_weight": F.col("tenure"),
        "charges_weight": F.col("monthly_charges"),
    }
    return fit_per_group(customers, "market_id", terms).withColumnRenamed(
        "rows", "customers"
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_examples(read_table(spark, data_dir, "subscribers"))


def _train_and_test(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> tuple[ChurnModel, DataFrame]:
    examples = _load_examples(spark, data_dir)
    model = train(get_train_split(examples), FULL_FEATURES, classifier)
    scored = model.score(get_test_split(examples))
    return model, scored.select("customer_id", "label", *SCORE_COLUMNS)


def _publish(model: ChurnModel, scores: DataFrame, output_dir: str) -> DataFrame:
    """Commit a model and its scores as one version, so that readers never see them mismatched."""
    spark = scores.sparkSession
    with VersionedDirectory(spark, output_dir).publish() as version_dir:
        save_model = partial(model.save, f"{version_dir}/model")
        run_concurrently(
            spark, [save_model, partial(scores.write.parquet, f"{version_dir}/scores")]
        )
    return spark.read.schema(scores.schema).parquet(f"{version_dir}/scores")


def _get_latest_version_dir(spark: SparkSession, model_dir: str) -> str:
    version_dir = VersionedDirectory(spark, model_dir).latest()
    if version_dir is None:
        raise InputError(f"no model has been published in {model_dir}")
    return version_dir


def _build_weight_table(spark: SparkSession, model: ChurnModel) -> DataFrame:
    weights = model.classifier.coefficients.toArray().tolist()
    rows = [
        (*slot, weight)
        for slot, weight in zip(model.encoding.slots, weights, strict=True)
    ]
    return create_local_dataframe(
        spark,
        [
            *rows,
            (
                "intercept",
                None,
                model.encoding.training_rows,
                model.scorecard().intercept,
            ),
        ],
        "feature string, category string, training_rows bigint, weight double",
    )
