import pytest

from stayscore.errors import InputError, TrainingDataError
from stayscore.models.training import ChurnModel
from stayscore.plans import modelling
from stayscore.sources.tables import table_path
from stayscore.sql_definitions import sql_definitions
from tests.support import exact_fits
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.frames import as_dict
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import write_tables


def align_scores(customers, scores):
    """Assert one valid score per customer and return a pandas DataFrame aligned with `customers`."""
    scores_pdf = scores.toPandas().set_index("customer_id")
    assert sorted(scores_pdf.index) == sorted(customers.customer_id)
    scores_pdf = scores_pdf.loc[customers.customer_id]
    assert scores_pdf.label.tolist() == customers.label.tolist()
    assert scores_pdf.probability.between(0, 1).all()
    return scores_pdf


def align_weights(reference, weights_df):
    weights = {(row.feature, row.category): row.weight for row in weights_df.collect()}
    assert set(weights) == set(reference.slots)
    return [weights[slot] for slot in reference.slots]


@pytest.fixture(scope="module")
def published(spark, medium_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    return model_dir, modelling.train_and_score_holdout(spark, medium_dir, model_dir)


def test_holdout_scores_match_reference_model(published, medium_split, exact_model):
    test = medium_split[1]
    actual = align_scores(test, published[1])
    assert (
        exact_fits.fraction_within_tolerance(
            1e-3, actual.probability, exact_model.probabilities(test)
        )
        > 0.99
    )
    assert (actual.prediction == (actual.probability > 0.5)).all()


def test_reloaded_model_reproduces_published_scores(
    spark, published, medium_dir, tmp_path
):
    model_dir, scores = published
    subscribers_path = table_path(medium_dir, "subscribers")
    output_dir = str(tmp_path)
    rescored_df = modelling.score_with_published_model(
        spark, subscribers_path, model_dir, output_dir, "customer_id"
    )
    assert_same_rows(
        rescored_df.join(scores, "customer_id", "semi"), scores.drop("label")
    )


def test_failed_refit_preserves_previous_model(
    spark, published, small_dir, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("the storage is gone")

    model_dir, scores = published
    slots = modelling.load_published_model(spark, model_dir).encoding.slots
    monkeypatch.setattr(ChurnModel, "save", raise_storage_error)
    with pytest.raises(OSError, match="gone"):
        modelling.refit_after_updates(spark, small_dir, model_dir)
    assert modelling.load_published_model(spark, model_dir).encoding.slots == slots
    assert_same_rows(modelling.read_published_scores(spark, model_dir), scores)


def test_refit_trains_on_updated_customers(spark, medium_dir, tmp_path):
    updated = run_sql(
        sql_definitions()["merge_subscriber_updates"], medium_dir
    ).to_pandas()
    customers = exact_fits.prepare_labelled_records(updated).dropna(
        subset=["tenure", "monthly_charges"]
    )
    reference = exact_fits.ExactModel(customers[customers.is_training])
    actual = align_scores(
        customers, modelling.refit_after_updates(spark, medium_dir, str(tmp_path))
    )
    encoding = modelling.load_published_model(spark, str(tmp_path)).encoding
    assert (actual.split == "train").tolist() == customers.is_training.tolist()
    assert (
        exact_fits.fraction_within_tolerance(
            1e-3, actual.probability, reference.probabilities(customers)
        )
        > 0.99
    )
    assert {slot[:2] for slot in encoding.slots} == set(reference.slots[:-1])
    assert encoding.fills == {"total_charges": reference.fill}


def test_holdout_rows_do_not_leak_into_training(spark, odd_dir, tmp_path):
    holdout_ids = set(
        exact_fits.split(exact_fits.read(odd_dir, "subscribers"))[1].customer_id
    )
    overrides = {"contract": "Lifetime", "total_charges": "1e9", "churn": "Yes"}
    rows = make_edge_case_tables()["subscribers"]
    rows = [
        row | overrides if row["customer_id"] in holdout_ids else row for row in rows
    ]
    weights_before, weights_after = (
        modelling.elastic_net_weights(spark, data_dir, strength=0.1)
        for data_dir in (odd_dir, write_tables(tmp_path, subscribers=rows))
    )
    assert_same_rows(weights_after, weights_before)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_logistic_weights_minimise_log_loss(spark, request, capsys, tables):
    data_dir = request.getfixturevalue(tables)
    training = exact_fits.split(exact_fits.read(data_dir, "subscribers"))[0]
    reference = exact_fits.ExactModel(training)
    weights_df = modelling.logistic_weights(spark, data_dir)
    contract_counts = as_dict(
        weights_df.where("feature = 'contract'"), "category", "training_rows"
    )
    assert (
        reference.objective(align_weights(reference, weights_df))
        < reference.objective() + 1e-4
    )
    assert contract_counts == training.contract.value_counts().to_dict()
    assert "The fit converged in" in capsys.readouterr().out


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_elastic_net_weights_minimise_penalised_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training = exact_fits.split(exact_fits.read(data_dir, "subscribers"))[0]
    reference = exact_fits.ExactModel(training, strength=0.01, l1_share=0.5)
    weights = align_weights(reference, modelling.elastic_net_weights(spark, data_dir))
    assert reference.objective(weights) == pytest.approx(
        reference.objective(), abs=1e-7
    )
    assert weights.count(0.0) > 10


@pytest.mark.parametrize(
    "job", [modelling.random_forest_holdout, modelling.boosted_trees_holdout]
)
def test_tree_auc_is_comparable_to_logistic_regression(
    spark, medium_dir, medium_split, exact_model, job
):
    test = medium_split[1]
    actual = align_scores(test, job(spark, medium_dir))
    logistic_auc = exact_fits.roc_auc(test.label, exact_model.probabilities(test))
    assert exact_fits.roc_auc(actual.label, actual.probability) > logistic_auc - 0.015
    assert actual.probability.mean() == pytest.approx(actual.label.mean(), abs=0.025)
    assert (actual.prediction == (actual.probability > 0.5)).all()


@pytest.mark.parametrize(
    "job", [modelling.random_forest_holdout, modelling.boosted_trees_holdout]
)
def test_tree_count_and_depth_are_configurable(spark, small_dir, job):
    scores = job(spark, small_dir, trees=1, depth=2, seed=5)
    assert 1 < scores.select("probability").distinct().count() <= 4


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(TrainingDataError):
        modelling.train_and_score_holdout(spark, empty_dir)


def test_loading_missing_model_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no model has been published"):
        modelling.load_published_model(spark, str(tmp_path))
