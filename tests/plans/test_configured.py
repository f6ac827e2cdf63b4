"""Tests for config-driven training and CSV scoring by column name. All CSV data is synthetic."""

import pytest

from stayscore import cli
from stayscore.errors import ConfigurationError, InputError
from stayscore.plans import modelling
from stayscore.plans.configured import parse_plan, train_from_config
from stayscore.sources.tables import table_path
from tests.support.frames import sorted_rows
from tests.support.reports import read_report
from tests.support.tables import csv_line, customer, write_tables

CONFIGURATION = """
[input]
path = "{folder}/csv"
key = "Account"
target = "Outcome"
positive = "gone"
categorical = ["Plan Name"]
numeric = ["Age"]
types = {{ Age = "int" }}

[split]
train_percent = 50

[output]
path = "{folder}/out"

[runs]
stump = {{ model = "boosted", trees = 1, depth = 1, seed = 3 }}
linear = {{ model = "logistic", strength = 0.01 }}
"""


def test_configured_runs_resolve_columns_by_name(spark, tmp_path, capsys):
    records = [
        (f"K{n}", "ab"[n % 2], n % 5, ["gone", "here"][n % 2]) for n in range(80)
    ]
    header = ("Account", "Plan Name", "Age", "Outcome")
    files = {
        "forward": [header, *records[:40], ("K99", "a", "old", "gone")],
        "backward": [row[::-1] for row in [header, *records[40:]]],
        "lower": [[name.lower() for name in header], records[0]],
    }
    (tmp_path / "csv").mkdir()
    for name, rows in files.items():
        (tmp_path / "csv" / f"{name}.csv").write_text("\n".join(map(csv_line, rows)))
    (tmp_path / "runs.toml").write_text(CONFIGURATION.format(folder=tmp_path))

    assert cli.main(["train", str(tmp_path / "runs.toml")], spark) == 0
    stdout = capsys.readouterr().out
    assert "lower.csv" in stdout and "Skipped 2 of 82 records" in stdout
    predictions = spark.read.parquet(str(tmp_path / "out" / "predictions"))
    assert predictions.select("run_name", "file_id").distinct().count() == 4
    for run in ("stump", "linear"):
        report = dict(read_report(tmp_path / "out" / "reports" / run))
        assert ",".join(report) == "Accuracy,Precision,Recall,F1 Score,TP,TN,FP,FN"
        assert (report["Accuracy"], report["TP"] + report["TN"]) == (
            1,
            predictions.count() / 2,
        )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("good", "bad", "complaint"),
    [
        ("[split]", "[split", "no valid TOML"),
        ("[split]", "[splot]", "no table splot"),
        ('key = "Account"', "", "lacks input.key"),
        ("positive", "positiv", "no setting input.positiv"),
        ('["Age"]', '"Age"', "input.numeric must be of type list"),
        ('["Age"]', "[1]", "must list column names"),
        ('["Plan Name"]', '["Age"]', "one role"),
        ('Age = "int"', 'Age = "date"', "input.types.Age"),
        ("= 50", "= 150", "train_percent"),
        ("trees = 1", "trees = 0", "runs.stump: trees must be"),
        ("trees = 1", "leaves = 1", "runs.stump: .* cannot take"),
        ('"boosted"', '"neural"', "no model 'neural'"),
        ("stump =", '"../up" =', "a name that can be a folder's"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(good, bad, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        parse_plan(CONFIGURATION.format(folder="x").replace(good, bad))


def test_missing_config_or_input_raises_input_error(spark, tmp_path):
    path = tmp_path / "runs.toml"
    with pytest.raises(InputError, match="no configuration file"):
        train_from_config(spark, str(path))
    path.write_text(CONFIGURATION.format(folder=tmp_path))
    with pytest.raises(InputError, match="cannot read CSV files"):
        train_from_config(spark, str(path))


def test_published_model_scores_csv_without_churn_column(spark, tmp_path, capsys):
    churn_labels = ["Yes" if n % 7 < 4 - n // 10 else "No" for n in range(40)]
    customers = [
        customer(n, tenure=n, churn=churn) for n, churn in enumerate(churn_labels)
    ]
    subscribers_path = table_path(
        write_tables(tmp_path, subscribers=customers), "subscribers"
    )
    model_dir, csv_path, output_dir = (
        str(tmp_path / name) for name in ("model", "new.csv", "scores")
    )
    with pytest.raises(InputError, match="no model"):
        modelling.score_csv(spark, model_dir, csv_path, output_dir)
    assert cli.main(["publish", subscribers_path, model_dir], spark) == 0

    new_customers = [
        customer(1, tenure=0),
        customer(2, tenure=39, gender="new"),
        customer(3, tenure=""),
    ]
    columns = [name for name in reversed(new_customers[0]) if name != "churn"]
    rows = [
        [name.upper() for name in columns],
        *[[record[name] for name in columns] for record in new_customers],
    ]
    (tmp_path / "new.csv").write_text("\n".join(map(csv_line, rows)))
    assert cli.main(["score-csv", csv_path, model_dir, output_dir], spark) == 0
    assert "Skipped 1 of 3 records" in capsys.readouterr().out
    scores = modelling.score_csv(spark, model_dir, csv_path, output_dir)
    assert sorted_rows(scores, "line_no", "all_seen", "prediction") == [
        (2, True, 1),
        (3, False, 0),
    ]

    for metadata_file in (tmp_path / "model").glob("*/model/metadata/part-*"):
        metadata_file.write_text("made unreadable for the test")
    with pytest.raises(InputError, match="cannot read the model"):
        modelling.score_csv(spark, model_dir, csv_path, output_dir)
