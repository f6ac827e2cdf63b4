"""Tests for quality filtering. All low-quality texts are synthetic."""

import pytest

from stayscore.llm import quality, queries
from stayscore.llm.quality import DEFAULT_RULES, TextMetrics, Rule
from stayscore.sources.tables import read_table
from tests.llm.samples import (
    append_documents,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support.comparison import assert_same_rows, run_sql

SQL_DEFINITION = queries.sql_definition("quality_verdicts")
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, 6),
    "repeated_phrases": f"{generate_prose(1, 4)} " * 3,
    "word_length": " ".join(word * 3 for word in words(1, 60)),
    "symbols": "## ".join(words(1, 60)),
    "repeated_lines": "\n".join(
        f"{generate_prose(n, 1, length=3)}\nAdvertisement" for n in range(20)
    ),
    "few_real_words": " ".join(f"{word} {n}.50" for n, word in enumerate(words(1, 40))),
    "shouted": generate_prose(1, 10).upper(),
    "dominant_word": " buy ".join(words(1, 60)),
}


def test_generated_documents_match_reference_sql_and_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    assert_same_rows(verdicts_df, run_sql(SQL_DEFINITION, medium_dir))
    labelled_pdf = verdicts_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    pass_rates = (
        labelled_pdf[labelled_pdf.n_words >= quality.MIN_WORDS]
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), *enumerate(LOW_QUALITY_TEXTS.values())], []]
)
def test_edge_case_and_empty_tables_match_reference_sql(spark, tmp_path, rows):
    append_documents(tmp_path / "documents.parquet", rows)
    data_dir = str(tmp_path)
    assert_same_rows(
        queries.quality_verdicts(spark, data_dir), run_sql(SQL_DEFINITION, data_dir)
    )


def test_metrics_match_hand_computed_values():
    metrics = TextMetrics("a b c é#\n \n \na b c\nx\u00a0y\na b c\n".encode())
    assert [getattr(metrics, name) for name in quality.REPORTED_METRICS] == [
        11,
        14,
        1,
        1,
        9,
    ]
    assert TextMetrics(b"a a a a").n_repeat_words == 4


@pytest.mark.parametrize("name", LOW_QUALITY_TEXTS)
def test_low_quality_text_fails_only_its_matching_rule(name):
    metrics = TextMetrics(LOW_QUALITY_TEXTS[name].encode())
    assert [rule.name for rule in DEFAULT_RULES if rule.rejects(metrics)] == [name]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        Rule("idle", lambda metrics: False),
        Rule("slow", lambda metrics: sum(range(100_000)) > 0),
        Rule("rare", lambda metrics: metrics.text == b"0"),
        Rule("common", lambda metrics: metrics.text != b"0"),
    ]
    docs_df = make_documents_df(spark, [(n, str(n % 40)) for n in range(200)])
    cascade = quality.plan_cascade(docs_df, rules)
    assert [rule.name for rule in cascade] == ["common", "rare", "slow", "idle"]


def test_metric_evaluation_short_circuits_on_first_rejection():
    metrics = TextMetrics(b"short")
    assert quality.find_rejecting_rule(DEFAULT_RULES, metrics) == "too_short"
    assert set(vars(metrics)) == {"text", "words"}


def test_rule_order_does_not_affect_results(spark):
    clean_rows = [(100, generate_prose(1, 10)), (None, generate_prose(2, 10))]
    docs_df = make_documents_df(
        spark, [*enumerate(LOW_QUALITY_TEXTS.values()), (99, None), *clean_rows]
    )
    for cascade in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert_same_rows(
            quality.drop_rejected(docs_df, cascade),
            make_documents_df(spark, clean_rows),
        )
