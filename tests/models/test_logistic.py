import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscore.models import logistic
from stayscore.models.classifiers import Logistic
from stayscore.models.features import (
    FULL_FEATURES,
    FeatureSpec,
    fit_encodings,
    prepare_examples,
)
from stayscore.session import session_defaults
from stayscore.sources.tables import read_table

SCALES = {
    "monthly_charges": (60.0, 50.0),
    "tenure": (30.0, 40.0),
    "total_charges": (0.0, 3000.0),
}


def compute_dense_loss_and_derivatives(pdf, problem, weights):
    """Compute the loss, gradient and Hessian from a dense matrix of one-hot and numeric features."""
    pdf = pdf.fillna(problem.encoding.fills)
    columns = [
        (
            (pdf[name] - SCALES[name][0]) / SCALES[name][1]
            if value is None
            else pdf[name] == value
        )
        for name, value, _ in problem.encoding.slots
    ]
    x = np.column_stack([*columns, np.ones(len(pdf))])
    sample_weights = pdf[problem.settings.weight_column].to_numpy(float)
    labels = pdf.label.to_numpy()
    probs = 1 / (1 + np.exp(-x @ weights))
    loss = -sample_weights @ np.log(np.where(labels, probs, 1 - probs))
    return (
        loss,
        sample_weights * (probs - labels) @ x,
        x.T * (sample_weights * probs * (1 - probs)) @ x,
    )


@pytest.mark.parametrize("spec", [FULL_FEATURES, FeatureSpec(categorical=())])
def test_packed_block_loss_and_derivatives_match_dense_reference(
    spark, small_dir, monkeypatch, spec
):
    monkeypatch.setattr(logistic, "CELLS_PER_BLOCK", 2_000)
    subsets = {"some": F.col("customer_id") % 7 == 0, "times": F.col("customer_id") % 3}
    examples_df = prepare_examples(
        read_table(spark, small_dir, "subscribers")
    ).withColumns(subsets)
    problems = [
        logistic.FitProblem(encoding, Logistic(reg_param, weight_column=name))
        for name, encoding in zip(
            subsets, fit_encodings(examples_df, spec, list(subsets.values()))
        )
        for reg_param in (0.001, 0.1)
    ]
    sample_normal = np.random.default_rng(1).normal
    trial_weights = {
        i: sample_normal(0, 0.2, len(problem.encoding.slots) + 1)
        for i, problem in enumerate(problems)
    }
    with session_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        design_matrix = logistic._DesignMatrix(examples_df, problems, SCALES)
        assert 1 < design_matrix.table.count() < 10
        sums = design_matrix.sums(trial_weights)
    examples_pdf = examples_df.toPandas()
    for i, problem in enumerate(problems):
        for actual, expected in zip(
            sums[i][2:],
            compute_dense_loss_and_derivatives(examples_pdf, problem, trial_weights[i]),
            strict=True,
        ):
            np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)
