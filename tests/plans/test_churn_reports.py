"""End-to-end tests for the churn report jobs. All CSV data, including malformed lines, is synthetic."""

import pytest

from stayscore.errors import InputError
from stayscore.models.features import COMPACT_FEATURES
from stayscore.operators.splitting import Holdout
from stayscore.plans import churn_reports
from stayscore.sources import exports
from tests.support import exact_fits
from tests.support.frames import as_dict
from tests.support.reports import read_report
from tests.support.tables import HEADER, csv_line, customer


def expected_values(records, columns, **split_options):
    training, test = exact_fits.split(records, **split_options)
    probabilities = exact_fits.ExactModel(training, columns).probabilities(test)
    tn, fp, fn, tp = exact_fits.compute_confusion_counts(
        test.label, probabilities
    ).values()
    ratios = {
        "Precision": tp / (tp + fp),
        "Recall": tp / (tp + fn),
        "F1 Score": 2 * tp / (2 * tp + fp + fn),
    }
    return (
        {"Accuracy": (tp + tn) / len(test)},
        ratios,
        {"TP": tp, "TN": tn, "FP": fp, "FN": fn},
    )


def test_full_report_from_csv_matches_reference_metrics(
    spark, small_dir, tmp_path, capsys
):
    customers = exact_fits.read(small_dir, "subscribers")
    csv_text = customers.astype({"tenure": "Int64", "market_id": "Int64"}).to_csv(
        index=False
    )
    (tmp_path / "export.csv").write_text(
        csv_text + f'\n{HEADER}\n1,"cut sho\n', encoding="utf-8"
    )
    report = churn_reports.report_on_csv(
        spark, str(tmp_path / "export.csv"), str(tmp_path / "report"), COMPACT_FEATURES
    )

    accuracy, ratios, counts = expected_values(customers, COMPACT_FEATURES.categorical)
    expected = accuracy | ratios | counts
    assert report.collect() == [
        (n, *row) for n, row in enumerate(expected.items(), start=1)
    ]
    assert read_report(tmp_path / "report") == list(expected.items())

    invalid_count = len(customers) - sum(map(len, exact_fits.split(customers)))
    stdout = capsys.readouterr().out
    assert "total_charges: double" in stdout
    assert f"Skipped {invalid_count + 3} of {len(customers) + 3} records" in stdout
    assert f"True Positives (TP) : {counts['TP']}\n" in stdout
    assert f"Recall   : {ratios['Recall']:.2%}\n" in stdout


def test_compact_report_counts_duplicate_rows(spark, medium_dir, tmp_path, capsys):
    accounts = exact_fits.read(medium_dir, "plan_accounts")
    columns = COMPACT_FEATURES.categorical
    _, ratios, counts = expected_values(accounts, columns, key="account_id", seed=42)
    report = churn_reports.churn_report_compact(spark, medium_dir, str(tmp_path))
    assert as_dict(report, "metric", "value") == counts | ratios
    assert read_report(tmp_path) == list((counts | ratios).items())
    assert f"F1 Score:  {ratios['F1 Score']:.2f}\n" in capsys.readouterr().out


def test_local_table_without_ids_or_churners_reports_only_true_negatives(
    spark, odd_dir, tmp_path
):
    accounts = exact_fits.read(odd_dir, "plan_accounts").drop(columns="account_id")
    report = churn_reports.report_on_table(
        spark, accounts.assign(churn="No"), str(tmp_path), holdout=Holdout(key=None)
    )
    metrics = as_dict(report, "metric", "value")
    assert metrics.pop("TN") > 0
    assert set(metrics.values()) == {0}


def test_missing_input_raises_before_writing_output(spark, tmp_path):
    with pytest.raises(InputError, match="missing.csv"):
        churn_reports.report_on_csv(
            spark, str(tmp_path / "missing.csv"), str(tmp_path / "report")
        )
    assert not (tmp_path / "report").exists()


def test_scans_csv_once_and_reports_missing_header(
    spark, tmp_path, monkeypatch, capsys
):
    lines_read = spark.sparkContext.accumulator(0)
    original_locate_lines = exports.locate_lines

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    def locate_lines_spy(text_df):
        lines_df = original_locate_lines(text_df)
        return lines_df.mapInArrow(count_lines, lines_df.schema)

    monkeypatch.setattr(exports, "locate_lines", locate_lines_spy)
    monkeypatch.setattr(type(spark.range(0)), "show", lambda *_, **__: None)
    records = [
        csv_line(customer(n, churn="Yes" if n % 3 else "No").values())
        for n in range(60)
    ]
    (tmp_path / "export.csv").write_text("\n".join(records))
    paths = str(tmp_path / "export.csv"), str(tmp_path / "report")
    churn_reports.report_on_csv(spark, *paths, COMPACT_FEATURES)
    assert lines_read.value == len(records)
    assert "export.csv lacks the expected header" in capsys.readouterr().out
