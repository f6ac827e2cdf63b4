"""Tests for URL filtering. All URLs are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayscore.execution import create_local_dataframe
from stayscore.llm import queries
from stayscore.llm.url_filter import ALLOW, BLOCK, UrlRule, TermBlocklist, classify_urls
from tests.support.comparison import assert_same_rows, run_sql

SQL_DEFINITION = queries.sql_definition("url_verdicts")
EXPECTED_VERDICTS = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.net/en/": ("", "", None, ALLOW),
    "http://WWW.Éxample.NET/A?b#c": ("www.Éxample.net", "/A", "net/", BLOCK),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
    "http://a.example.net/en/casino": (
        "a.example.net",
        "/en/casino",
        "example.net/en/",
        ALLOW,
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
    "x://example.com/de/\n://org/": (
        "example.com",
        "/de/\n://org/",
        "example.com/de/",
        BLOCK,
    ),
    "http://example.com/DE/": ("example.com", "/DE/", None, ALLOW),
    "http://casino.example.org/es/": ("casino.example.org", "/es/", None, BLOCK),
}


def collect_url_verdicts(spark, urls, *filter_args):
    pages_df = create_local_dataframe(
        spark, enumerate(urls), "page_id bigint, url string"
    )
    return classify_urls(pages_df, *filter_args).orderBy("page_id").collect()


def test_generated_pages_match_reference_sql(spark, medium_dir):
    assert_same_rows(
        queries.url_verdicts(spark, medium_dir), run_sql(SQL_DEFINITION, medium_dir)
    )


@pytest.mark.parametrize(
    "urls",
    [
        [*EXPECTED_VERDICTS, *EXPECTED_VERDICTS, "http://a.test/" + "free-" * 100_000],
        [],
    ],
)
def test_edge_case_and_empty_tables_match_reference_sql(spark, tmp_path, urls):
    ids = pa.array([n // 2 or None for n in range(len(urls))], pa.int64())
    columns = {name: pa.array(urls, pa.string()) for name in ("url", "hits", "verdict")}
    pq.write_table(pa.table({"page_id": ids, **columns}), tmp_path / "pages.parquet")
    assert_same_rows(
        queries.url_verdicts(spark, str(tmp_path)),
        run_sql(SQL_DEFINITION, str(tmp_path)),
    )


def test_parses_host_and_path_and_applies_expected_rule(spark):
    assert [
        row[1:5]
        for row in collect_url_verdicts(spark, EXPECTED_VERDICTS, queries.CRAWL_RULES)
    ] == list(EXPECTED_VERDICTS.values())


def test_blocks_urls_with_one_strict_or_two_distinct_soft_terms(spark):
    expected = {
        "http://a.test/XXX": BLOCK,
        "http://a.test/%70orn2": BLOCK,
        "http://specialist.test/essex-winter": ALLOW,
        "http://free.test/free/free": ALLOW,
        "http://free.test/?q=poker": BLOCK,
        "viagra": BLOCK,
    }
    assert [row.verdict for row in collect_url_verdicts(spark, expected)] == list(
        expected.values()
    )


def test_supports_custom_weights_and_overlapping_terms(spark):
    blocklist = TermBlocklist(
        strict=(), soft={"Big-Win": 2.5, "win": 0.5, "now": 0.5}, soft_limit=3
    )
    rows = collect_url_verdicts(
        spark, ["http://big-win.test", "http://win-now.test"], (), blocklist
    )
    assert [(row.soft_weight, row.verdict) for row in rows] == [(3, BLOCK), (1, ALLOW)]


def test_block_rule_takes_precedence_on_tie_and_blocklist_may_be_empty(spark):
    rules = [UrlRule(BLOCK, "a.test"), UrlRule(ALLOW, "a.test")]
    rows = collect_url_verdicts(
        spark, ["http://a.test", "http://xxx.test"], rules, TermBlocklist((), {})
    )
    assert [row.verdict for row in rows] == [BLOCK, ALLOW]
