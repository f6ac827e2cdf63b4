import numpy as np
import pytest

from stayscore.plans import evaluation
from stayscore.sql_definitions import sql_definitions
from tests.support import exact_fits
from tests.support.comparison import run_sql
from tests.support.reports import read_report
from tests.support.tables import score, write_tables


def test_writes_one_ordered_report_per_model_and_overwrites_on_rerun(
    spark, odd_dir, tmp_path
):
    output_dir = tmp_path / "reports"
    evaluation.write_metric_reports(spark, odd_dir, str(output_dir))
    scores = [
        score(1, 0.9, "Yes"),
        score(1, 0.9, "Yes"),
        score(2, 0.5, "Yes"),
        score(3, 0.1, "No"),
    ]
    data_dir = write_tables(
        tmp_path, score_log=scores, model_registry=[{"model_id": 1}]
    )
    evaluation.write_metric_reports(spark, data_dir, str(output_dir))
    assert [partition_dir.name for partition_dir in output_dir.glob("model_id=*")] == [
        "model_id=1"
    ]
    assert read_report(output_dir / "model_id=1") == [
        *[("Accuracy", 2 / 3), ("Precision", 1), ("Recall", 0.5), ("F1 Score", 2 / 3)],
        *[("TP", 1), ("TN", 1), ("FP", 0), ("FN", 1)],
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_roc_curve_is_within_tolerance_of_exact_curve(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = run_sql(sql_definitions()["roc_points"], data_dir).to_pandas()
    exact_curves = {
        key: group
        for key, group in points.groupby("model_id")
        if group.tp.any() and group.fp.any()
    }
    actual = (
        evaluation.approx_roc_curve(spark, data_dir).toPandas().sort_values("fpr_pct")
    )
    assert set(actual.model_id) == set(exact_curves)

    def get_max_tprs(roc_points, fpr_limits):
        return np.array(
            [
                roc_points.tpr[roc_points.fpr <= limit].to_numpy().max(initial=0)
                for limit in fpr_limits
            ]
        )

    for model_id, curve in actual.groupby("model_id"):
        assert curve.fpr_pct.tolist() == list(range(101))
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        assert (
            curve.tpr
            >= get_max_tprs(exact_curves[model_id], curve.fpr_pct / 100 - 0.002) - 0.002
        ).all()
        assert (
            curve.tpr
            <= get_max_tprs(exact_curves[model_id], curve.fpr_pct / 100 + 0.002) + 0.002
        ).all()


def test_approx_customer_counts_are_exact_at_low_cardinality(spark, odd_dir):
    score_log = exact_fits.read(odd_dir, "score_log").dropna(subset="customer_id")
    score_log = score_log[score_log.probability.between(0, 1)]
    months = score_log.scored_at.dt.to_period("M").dt.start_time.dt.date
    expected = {
        key: (
            group.customer_id.nunique(),
            group.customer_id[group.probability > 0.5].nunique(),
        )
        for key, group in score_log.groupby(["model_id", months])
    }
    actual = evaluation.approx_customers_flagged(spark, odd_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_approx_customer_counts_are_within_tolerance_at_high_cardinality(
    spark, tmp_path
):
    scores = [score(n, 0.9 if n % 2 else 0.1, customer_id=n) for n in range(200_000)]
    estimates = evaluation.approx_customers_flagged(
        spark, write_tables(tmp_path, score_log=scores)
    )
    assert [dtype for _, dtype in estimates.dtypes] == [
        "bigint",
        "date",
        "bigint",
        "bigint",
    ]
    assert estimates.first()[2:] == pytest.approx((200_000, 100_000), rel=0.02)
