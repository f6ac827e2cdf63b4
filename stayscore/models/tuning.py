"""Cross-validated regularization tuning for logistic regression."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscore.errors import TrainingDataError
from stayscore.execution import cached
from stayscore.models.classifiers import Logistic
from stayscore.models.features import FeatureSpec, fit_encodings
from stayscore.models.scorecard import score_with_scorecards
from stayscore.models.training import ChurnModel, train_with_encodings
from stayscore.operators.curves import roc_area


class Penalty(NamedTuple):
    """Elastic net regularization parameters."""

    strength: float
    l1_share: float


def cross_validate_penalties(
    train_df: DataFrame, spec: FeatureSpec, penalties: Sequence[Penalty], num_folds: int
) -> tuple[dict[Penalty, float], ChurnModel]:
    """Return each penalty's mean validation ROC AUC and the best model refitted on all rows.

    Medians and vocabularies are refitted without each held-out ``fold``. Unlike MLlib's
    ``CrossValidator``, which runs a separate fit per fold and penalty, all fits share their passes
    over the data, so a larger grid adds computation but no extra scans.
    """
    train_masks = {
        f"without_{fold}": F.col("fold") != fold for fold in range(num_folds)
    }
    *encodings, full_encoding = fit_encodings(
        train_df, spec, [*train_masks.values(), F.lit(True)]
    )
    candidates = [
        (encoding, Logistic(*penalty, weight_column=column))
        for (column, encoding), penalty in product(
            zip(train_masks, encodings), penalties
        )
    ]
    models = train_with_encodings(train_df.withColumns(train_masks), candidates)
    scorecards = {i: model.scorecard() for i, model in enumerate(models)}
    scored = score_with_scorecards(train_df, scorecards, "place", ["fold", "label"])
    held_out = scored.filter(f"place div {len(penalties)} = fold")
    with cached(held_out.select("place", "label", "probability")) as validation_df:
        aucs = dict(roc_area(validation_df, ["place"]).collect())
    if missing_auc := [i for i in scorecards if aucs.get(i) is None]:
        raise TrainingDataError(
            f"fold {missing_auc[0] // len(penalties)} lacks leavers or stayers, so it has no ROC area; "
            "use fewer folds"
        )
    mean_aucs = {
        penalty: sum(aucs[i] for i in range(offset, len(scorecards), len(penalties)))
        / num_folds
        for offset, penalty in enumerate(penalties)
    }
    return (
        mean_aucs,
        train_with_encodings(
            train_df, [(full_encoding, Logistic(*best_penalty(mean_aucs)))]
        )[0],
    )


def best_penalty(aucs: dict[Penalty, float]) -> Penalty:
    """Return the penalty with the highest AUC, breaking ties by higher strength, then L1 ratio."""
    return max(aucs, key=lambda penalty: (aucs[penalty], penalty))
