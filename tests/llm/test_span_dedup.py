from collections import Counter
from random import Random

import pytest

from stayscore.errors import ConfigurationError
from stayscore.llm import queries
from stayscore.llm.span_dedup import (
    SpanConfig,
    drop_repeated_spans,
    remove_repeated_spans,
)
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    read_generated_rows,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support.comparison import assert_same_rows
from tests.support.frames import as_dict

PASSAGE = generate_prose(0, 8)


def run_span_dedup(spark, rows, config=SpanConfig()):
    return as_dict(
        remove_repeated_spans(make_documents_df(spark, rows), config), "doc_id", "text"
    )


def test_generated_documents_match_brute_force(spark, medium_dir):
    rows = read_generated_rows(medium_dir)
    actual = queries.repeated_passages(spark, medium_dir).collect()
    assert {
        row.doc_id: row.text for row in actual
    } == brute_force.remove_duplicate_spans(rows)
    original_sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert {
        row.doc_id: len(row.text.encode()) + row.removed_bytes for row in actual
    } == original_sizes
    assert 0 < sum(row.removed_passages > 0 for row in actual) < len(actual) / 2


def test_keeps_only_first_occurrence_of_passage(spark):
    a, b, c = (generate_prose(seed, 2) for seed in (1, 2, 3))
    rewrapped = PASSAGE.replace(". ", ".\n\n")
    rows = [
        (7, f"{b} {rewrapped} {c}"),
        (3, f"{PASSAGE} {a} {PASSAGE}"),
        (None, PASSAGE),
    ]
    assert run_span_dedup(spark, rows) == {
        3: f"{PASSAGE} {a} ",
        7: f"{b} {c}",
        None: "",
    }


def test_deduplicates_long_sentence_but_not_short_sentences(spark):
    short_sentences = "Yes. No. Maybe so. Thanks."
    long_sentence = generate_prose(5, 1, length=55)
    rows = [
        (
            n,
            f"{generate_prose(n, 3)} {short_sentences} {generate_prose(-n - 50, 3)} {long_sentence}",
        )
        for n in (1, 2)
    ]
    assert run_span_dedup(spark, rows) == {
        1: rows[0][1],
        2: rows[1][1].removesuffix(long_sentence),
    }


@pytest.mark.parametrize("sentence_words", [2, 8, 20, 60, 10_000])
def test_all_occurrences_of_passage_over_fifty_words_share_a_span(sentence_words):
    rng = Random(sentence_words)

    def generate_text(num_words):
        separators = rng.choices(
            [" ", ". ", "\n", '?" '], [3 * sentence_words, 1, 1, 1], k=num_words
        )
        return "".join(
            map(str.__add__, words(rng.getrandbits(32), num_words), separators)
        ).encode()

    for _ in range(300):
        passage = generate_text(51).rstrip()
        contexts = [
            (generate_text(rng.randrange(70)), generate_text(rng.randrange(70)))
            for _ in range(3)
        ]
        texts = [
            passage,
            *[b"%s%s %s" % (prefix, passage, suffix) for prefix, suffix in contexts],
        ]
        assert set.intersection(
            *[{span[0] for span in SpanConfig().spans(text)} for text in texts]
        )


def test_removes_unpunctuated_duplicate_and_preserves_surrounding_words(spark):
    shared_words = words(0, 200)
    rows = [
        (n, " ".join([*words(n, 40), *shared_words, *words(n + 10, 40)]))
        for n in (1, 2)
    ]
    actual = run_span_dedup(spark, rows)
    assert (
        actual == brute_force.remove_duplicate_spans(rows) and actual[1] == rows[0][1]
    )
    remaining_words = actual[2].split()
    assert (remaining_words[:40], remaining_words[-40:]) == (
        words(2, 40),
        words(12, 40),
    )
    assert len(remaining_words) <= 80 + 2 * SpanConfig().spare_words


def test_periodic_texts_yield_few_spans_and_are_deduplicated(spark):
    rows = [(1, "And so on. " * 50_000), (2, "again " * 50_000)]
    assert [len(SpanConfig().spans(text.encode())) for _, text in rows] == [2, 3]
    assert run_span_dedup(spark, rows) == {
        1: "And so on. ",
        2: "again " * (1 + SpanConfig().spare_words),
    }


@pytest.mark.parametrize(
    "settings", [{"sentences": 0}, {"min_words": 31}, {"spare_words": -1}]
)
def test_rejects_invalid_span_config(settings):
    with pytest.raises(ConfigurationError):
        SpanConfig(**settings)


def test_supports_spans_with_fixed_sentence_count(spark):
    rows = [(1, "A. B. C. D."), (2, "X. B. C. Y. A. B. C. D. Z.")]
    config = SpanConfig(sentences=3, min_words=1, enough_words=1_000)
    assert run_span_dedup(spark, rows, config) == {
        1: "A. B. C. D.",
        2: "X. B. C. Y. Z.",
    }


def test_removes_frequent_passage_from_all_but_first_document(spark):
    rows = [(n, f"{generate_prose(n + 1, 1)} {PASSAGE}") for n in range(2_000)]
    actual = run_span_dedup(spark, rows)
    assert [
        doc_id
        for doc_id, text in actual.items()
        if text != f"{generate_prose(doc_id + 1, 1)} "
    ] == [0]


def test_edge_case_rows_without_duplicate_spans_are_unchanged(spark):
    actual = remove_repeated_spans(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(make_edge_case_rows())
    assert not any(row.removed for row in actual)


def test_preserves_columns_and_drops_documents_emptied_by_dedup(spark):
    rows = [
        (1, PASSAGE),
        (2, f" {PASSAGE}"),
        (3, f"Mine. {PASSAGE}"),
        (4, None),
        (5, " "),
    ]
    expected = [(1, PASSAGE), (3, "Mine. "), (4, None), (5, " ")]
    assert_same_rows(
        drop_repeated_spans(make_documents_df(spark, rows)),
        make_documents_df(spark, expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert run_span_dedup(spark, []) == {}
