import numpy as np
import pandas as pd
import pytest

from stayscore.errors import TrainingDataError
from stayscore.models.tuning import Penalty, best_penalty
from stayscore.plans import selection
from stayscore.plans.modelling import load_published_model
from tests.support import exact_fits
from tests.support.exact_fits import ExactModel, roc_auc
from tests.support.tables import customer, write_tables


def index_by_first_column(df):
    return {row[0]: row for row in df.collect()}


def get_confusion_counts(row):
    return {column: row[column] for column in ("tp", "fp", "fn", "tn")}


def test_grid_search_matches_reference_and_publishes_best_model(
    spark, small_dir, tmp_path
):
    training = exact_fits.split(exact_fits.read(small_dir, "subscribers"))[0]
    rows = selection.cross_validated_search(spark, small_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == [
        (0.001, 0),
        (0.001, 0.5),
        (0.1, 0),
        (0.1, 0.5),
    ]
    for row in rows:
        fold_aucs = []
        for _, validation_fold in training.groupby(training.key_hash % 3):
            training_folds = training.drop(validation_fold.index)
            reference = ExactModel(
                training_folds, strength=row.strength, l1_share=row.l1_share
            )
            fold_aucs.append(
                roc_auc(validation_fold.label, reference.probabilities(validation_fold))
            )
        assert row.mean_auc == pytest.approx(np.mean(fold_aucs), abs=1e-4)

    (best,) = [row for row in rows if row.is_best]
    model = load_published_model(spark, str(tmp_path))
    assert best.mean_auc == max(row.mean_auc for row in rows)
    assert (
        model.classifier.getRegParam(),
        model.classifier.getElasticNetParam(),
    ) == best[:2]
    assert model.encoding.training_rows == len(training)


def test_grid_search_raises_when_fold_has_no_churners(spark, tmp_path):
    rows = exact_fits.prepare_labelled_records(
        pd.DataFrame([customer(n) for n in range(90)])
    )
    churned_ids = rows.customer_id[
        (rows.key_hash % 3 != 1) & (rows.customer_id % 2 == 0)
    ].tolist()
    customers = [
        customer(n, churn="Yes" if n in churned_ids else "No") for n in range(90)
    ]
    with pytest.raises(TrainingDataError, match="fold 1 lacks"):
        selection.cross_validated_search(
            spark, write_tables(tmp_path, subscribers=customers)
        )


def test_best_penalty_breaks_ties_by_higher_strength_then_l1_ratio():
    tied_penalties = [Penalty(0.1, 0), Penalty(0.1, 0.5), Penalty(0.01, 1)]
    auc_by_penalty = dict.fromkeys(tied_penalties, 0.8) | {Penalty(1, 1): 0.7}
    assert best_penalty(auc_by_penalty) == (0.1, 0.5)


def test_model_families_are_evaluated_on_same_holdout(
    spark, medium_dir, medium_split, exact_model
):
    test = medium_split[1]
    probabilities = exact_model.probabilities(test)
    expected_counts = exact_fits.compute_confusion_counts(test.label, probabilities)
    rows = index_by_first_column(selection.compare_model_families(spark, medium_dir))
    assert set(rows) == {"logistic", "forest", "boosted"}
    assert get_confusion_counts(rows["logistic"]) == pytest.approx(
        expected_counts, abs=3
    )
    for row in rows.values():
        assert (row.tp + row.fn, row.fp + row.tn) == (
            test.label.sum(),
            (1 - test.label).sum(),
        )
        assert row.auc == pytest.approx(roc_auc(test.label, probabilities), abs=0.02)
        assert row.tp + row.tn > expected_counts["tp"] + expected_counts[
            "tn"
        ] - 0.02 * len(test)


def test_feature_set_metrics_match_reference_models(spark, medium_dir, medium_split):
    training, test = (
        split.assign(
            contract_internet=split.contract + "\n" + split.internet_service,
            tenure_band=pd.cut(
                split.tenure, [0, 12, 48, np.inf], right=False, labels=False
            ),
        )
        for split in medium_split
    )
    rows = index_by_first_column(selection.compare_feature_sets(spark, medium_dir))
    assert set(rows) == {"compact", "full", "engineered"}
    for name, row in rows.items():
        reference = ExactModel(training, selection.FEATURE_SETS[name])
        expected_auc = roc_auc(test.label, reference.probabilities(test))
        assert row.feature_count == len(reference.slots) - 1
        assert row.train_log_loss == pytest.approx(reference.objective(), abs=1e-5)
        assert row.test_auc == pytest.approx(expected_auc, abs=0.003)


def test_rebalancing_matches_class_weighted_reference_models(
    spark, medium_dir, medium_split
):
    training, test = medium_split
    class_counts = training.label.value_counts()
    balanced_weights = 1 / class_counts[training.label].to_numpy()
    expected = {
        "none": (len(training), None),
        "under": (2 * class_counts.min(), balanced_weights),
        "over": (2 * class_counts.max(), balanced_weights),
    }
    rows = index_by_first_column(selection.compare_rebalancing(spark, medium_dir))
    assert set(rows) == set(expected)
    for name, (training_rows, row_weights) in expected.items():
        probabilities = ExactModel(training, row_weights=row_weights).probabilities(
            test
        )
        expected_counts = exact_fits.compute_confusion_counts(test.label, probabilities)
        row = rows[name]
        assert row.training_rows == training_rows
        assert (row.tp + row.fn, row.fp + row.tn) == (
            test.label.sum(),
            (1 - test.label).sum(),
        )
        assert row.tp == pytest.approx(
            expected_counts["tp"], abs=0.025 * test.label.sum()
        )
        assert row.tp + row.tn == pytest.approx(
            expected_counts["tp"] + expected_counts["tn"], abs=0.025 * len(test)
        )
