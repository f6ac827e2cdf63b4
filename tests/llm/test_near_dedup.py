from collections import Counter
from random import Random

import numpy as np
import pytest

from stayscore.execution import create_local_dataframe
from stayscore.llm import near_dedup, queries
from stayscore.llm.components import connected_components
from stayscore.llm.minmax_hash import JaccardSimilarity
from stayscore.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.samples import (
    make_documents_df,
    read_generated_rows,
    make_edge_case_rows,
    generate_prose,
    words,
)
from tests.support.comparison import assert_same_rows


def assert_groups(actual, rows, shingle_size):
    actual = actual.collect()
    assert Counter(row[:3] for row in actual) == Counter(
        brute_force.find_near_duplicate_groups(rows, shingle_size)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def apply_random_edits(base_words, num_edits, rng):
    edited_words = list(base_words)
    for index in rng.sample(range(len(base_words)), num_edits):
        edited_words[index] = f"w{rng.random()}"
    return " ".join(edited_words)


def test_generated_documents_match_brute_force(spark, medium_dir):
    assert_groups(
        queries.near_copies(spark, medium_dir), read_generated_rows(medium_dir), 2
    )


def test_edge_case_rows_match_brute_force(spark):
    extra_rows = list(
        enumerate(
            ["ONE", "a b", " A\tB ", "É", "é", generate_prose(70, 9) + " x"], start=90
        )
    )
    rows = [*make_edge_case_rows(), *extra_rows, (96, generate_prose(40, 5_900))]
    assert_groups(near_duplicate_groups(make_documents_df(spark, rows)), rows, 5)


def test_finds_pairs_near_threshold_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SIGNATURES_PER_BLOCK", 16)
    rng, base_words = Random(0), words(0, 100)
    rows = [
        (n, apply_random_edits(base_words, rng.randint(2, 5), rng))
        for n in rng.sample(range(400), 400)
    ]
    assert (
        10
        < len({group for *_, group in brute_force.find_near_duplicate_groups(rows, 2)})
        < 300
    )
    assert_groups(
        near_duplicate_groups(make_documents_df(spark, rows), JaccardSimilarity(2)),
        rows,
        2,
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    vocabulary = [f"w{n}" for n in range(2_000)]
    chained_rows = [
        (50 - n, " ".join(vocabulary[10 * n : 10 * n + 90])) for n in range(40)
    ]
    below_threshold_rows = [
        (100, " ".join(vocabulary[1000:1090])),
        (101, " ".join(vocabulary[1010:1101])),
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, chained_rows + below_threshold_rows),
        JaccardSimilarity(shingle_words=1),
    )
    assert Counter(row.component_id for row in groups_df.collect()) == {
        11: 40,
        100: 1,
        101: 1,
    }


def test_keeps_one_document_per_group_with_all_columns(spark):
    rows = [
        (5, generate_prose(1, 20)),
        (3, generate_prose(1, 21)),
        (4, generate_prose(2, 20)),
        (6, None),
        (7, None),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, rows)),
        make_documents_df(spark, rows[1:]),
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    similarity = JaccardSimilarity(shingle_words=1)
    matches = []
    for trial in range(300):
        vocabulary = [f"{trial}-{n}".encode() for n in range(60)]
        left, right = (
            similarity.sketch(b" ".join(tokens))[2]
            for tokens in (vocabulary[:45], vocabulary[15:])
        )
        matches.append(np.frombuffer(left, np.uint8) == np.frombuffer(right, np.uint8))
    min_max_match_rates = np.reshape(matches, (300, 2, -1)).mean(axis=(0, 2))
    assert min_max_match_rates == pytest.approx([0.5 + 0.5 / 256] * 2, abs=0.01)


def test_parity_filter_prunes_candidates_without_false_negatives():
    similarity = JaccardSimilarity(2)
    rng = Random(1)
    base_words = words(1, 200)
    texts = [
        apply_random_edits(base_words, rng.randint(3, 9), rng).encode()
        for _ in range(80)
    ]
    shingle_sets = list(map(similarity.shingles, texts))
    sketches = list(map(similarity.sketch, texts))
    sizes = np.array([sketch[0] for sketch in sketches])
    parities = np.array([np.frombuffer(sketch[3], np.uint64) for sketch in sketches])
    is_candidate = np.array(
        [
            similarity.parities_allow(*size_and_parity, sizes, parities)
            for size_and_parity in zip(sizes, parities)
        ]
    )
    is_similar = np.array(
        [
            [similarity.are_alike(left, right) for right in shingle_sets]
            for left in shingle_sets
        ]
    )
    assert is_candidate[is_similar].all() and is_candidate[~is_similar].mean() < 0.1


def test_lsh_bands_meet_configured_miss_rate():
    for similarity in (
        JaccardSimilarity(),
        JaccardSimilarity(5, 60, band_values=3),
        JaccardSimilarity(percent=100),
    ):
        band_match_probability = (similarity.percent / 100) ** similarity.band_values
        assert (1 - band_match_probability) ** similarity.bands <= similarity.miss_rate


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(2_000, n) for n in range(1_000, 1_500)],
        (7_000, 7_000),
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    star_roots = dict.fromkeys([*range(1_001, 1_500), 2_000], 1_000)
    assert roots == dict.fromkeys(range(1, 300), 0) | star_roots
