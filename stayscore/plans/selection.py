"""Model selection: comparing regularisation, model families, feature sets and class balancing.

All candidates in a comparison use the same split and reuse any shared computation.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscore.columns import CATEGORICAL_COLUMNS
from stayscore.execution import (
    cached,
    run_concurrently,
    materialize,
    create_local_dataframe,
    repartition_for_parallelism,
)
from stayscore.functions.categories import TENURE_BANDS, band_name, feature_cross
from stayscore.functions.metrics import CONFUSION_CELLS
from stayscore.functions.risk import log_loss, prediction
from stayscore.models.classifiers import FAMILIES, Logistic, build_classifiers
from stayscore.models.features import (
    COMPACT_FEATURES,
    FULL_FEATURES,
    FeatureEncoder,
    FeatureSpec,
    prepare_examples,
)
from stayscore.models.scorecard import score_with_scorecards
from stayscore.models.training import train, train_classifiers, train_with_encodings
from stayscore.models.tuning import Penalty, best_penalty, cross_validate_penalties
from stayscore.operators.confusion import compute_confusion_matrix
from stayscore.operators.curves import roc_area
from stayscore.operators.sampling import oversampling_copy_count, undersample
from stayscore.operators.splitting import Holdout, get_test_split, get_train_split
from stayscore.sources.storage import VersionedDirectory, new_scratch_path
from stayscore.sources.tables import read_table

# Categorical columns of each feature set; every set also uses the three numeric features.
FEATURE_SETS = {
    "compact": COMPACT_FEATURES.categorical,
    "full": CATEGORICAL_COLUMNS,
    "engineered": (*CATEGORICAL_COLUMNS, "contract_internet", "tenure_band"),
}


def cross_validated_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strengths: Sequence[float] = (0.001, 0.1),
    l1_shares: Sequence[float] = (0.0, 0.5),
    folds: int = 3,
) -> DataFrame:
    """Tune the logistic model's regularisation by cross-validated grid search on the training set.

    The best model is refitted on the full training set and published to ``output_dir``.
    """
    penalties = [
        Penalty(*map(float, params)) for params in product(strengths, l1_shares)
    ]
    fold = (Holdout().key_hash() % folds).alias("fold")
    examples = prepare_examples(
        repartition_for_parallelism(read_table(spark, data_dir, "subscribers"))
    )
    with cached(
        get_train_split(examples).select(*FULL_FEATURES.inputs, "label", fold)
    ) as training:
        mean_aucs, model = cross_validate_penalties(
            training, FULL_FEATURES, penalties, folds
        )
    best = best_penalty(mean_aucs)
    with VersionedDirectory(
        spark, output_dir or new_scratch_path(spark, "tuned-model")
    ).publish() as version_dir:
        model.save(f"{version_dir}/model")
    return create_local_dataframe(
        spark,
        [(*penalty, auc, penalty == best) for penalty, auc in mean_aucs.items()],
        "strength double, l1_share double, mean_auc double, is_best boolean",
    )


def compare_model_families(
    spark: SparkSession, data_dir: str, settings: Mapping[str, Mapping] | None = None
) -> DataFrame:
    """Evaluate logistic regression, random forest and boosted trees on the same rows and features.

    ``settings`` maps each family to its hyperparameters, for example
    ``{"forest": {"trees": 100, "depth": 9, "seed": 1}}``.
    """
    examples = _load_examples(spark, data_dir)
    classifiers = build_classifiers(FAMILIES, settings)
    models = train_classifiers(get_train_split(examples), FULL_FEATURES, classifiers)
    predictions = [
        model.score(get_test_split(examples)).select(
            F.lit(family).alias("model_kind"), "label", "probability", "prediction"
        )
        for family, model in models.items()
    ]
    with cached(reduce(DataFrame.unionByName, predictions)) as scored:
        confusion = compute_confusion_matrix(scored, ["model_kind"])
        aucs = roc_area(scored, ["model_kind"])
        return materialize(confusion.join(aucs, "model_kind"))


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Evaluate the logistic model with more categorical columns, a feature cross and tenure bands.

    A feature set lists categorical columns, which may include the derived ``contract_internet`` and
    ``tenure_band``.
    """
    derived_columns = {
        "contract_internet": feature_cross(
            F.col("contract"), F.col("internet_service")
        ),
        "tenure_band": band_name(F.col("tenure"), TENURE_BANDS),
    }
    combined_spec = FeatureSpec(categorical=sorted(set().union(*feature_sets.values())))
    customers = read_table(spark, data_dir, "subscribers").withColumns(derived_columns)
    examples = prepare_examples(customers, combined_spec)
    training = get_train_split(examples)

    with cached(training.select(*combined_spec.inputs, "label")) as inputs:
        shared_encoding = FeatureEncoder(combined_spec).fit(inputs)
        encodings = {
            name: shared_encoding.restricted_to(FeatureSpec(categorical=columns))
            for name, columns in feature_sets.items()
        }
        models = train_with_encodings(
            inputs, [(encoding, Logistic()) for encoding in encodings.values()]
        )
    scorecards = {name: model.scorecard() for name, model in zip(encodings, models)}

    feature_counts = [
        (name, len(encoding.slots)) for name, encoding in encodings.items()
    ]
    losses = (
        score_with_scorecards(training, scorecards, "feature_set", ["label"])
        .groupBy("feature_set")
        .agg(F.avg(log_loss(F.col("log_odds"), F.col("label"))).alias("train_log_loss"))
    )
    with cached(
        score_with_scorecards(
            get_test_split(examples), scorecards, "feature_set", ["label"]
        )
    ) as test_scores:
        return materialize(
            create_local_dataframe(
                spark, feature_counts, "feature_set string, feature_count int"
            )
            .join(losses, "feature_set")
            .join(roc_area(test_scores, ["feature_set"]), "feature_set", "left")
            .withColumnRenamed("auc", "test_auc")
        )


def compare_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how balancing the training classes affects results on the unmodified test set.

    Oversampling is implemented by weighting each row by its copy count. This gives the same model
    as replicating the rows, and reuses the feature vectors of the unbalanced fit.
    """
    examples = _load_examples(spark, data_dir)
    inputs = get_train_split(examples).select(
        "customer_id", *FULL_FEATURES.inputs, "label"
    )
    with cached(inputs) as training:
        weighted = training.withColumn(
            "copies", oversampling_copy_count(training, "customer_id")
        )
        classifiers = {"none": Logistic(), "over": Logistic(weight_column="copies")}
        training_jobs = [
            lambda: train_classifiers(weighted, FULL_FEATURES, classifiers),
            lambda: {"under": train(undersample(training, "customer_id"))},
        ]
        models = ChainMap(*run_concurrently(spark, training_jobs, training.count()))
        row_counts = {
            name: model.encoding.training_rows for name, model in models.items()
        }
        row_counts["over"] = weighted.agg(F.sum("copies")).first()[0]

    scorecards = {name: model.scorecard() for name, model in models.items()}
    scored = score_with_scorecards(
        get_test_split(examples), scorecards, "sampling", ["label"]
    )
    scored = scored.withColumn("prediction", prediction(F.col("probability")))
    return (
        create_local_dataframe(
            spark, row_counts.items(), "sampling string, training_rows bigint"
        )
        .join(compute_confusion_matrix(scored, ["sampling"]), "sampling", "left")
        .fillna(0, list(CONFUSION_CELLS))
    )


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_examples(read_table(spark, data_dir, "subscribers"))
