import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
from pyspark.sql import functions as F

from stayscore.llm import queries
from stayscore.llm.sharding import assign_shards, assign_by_largest_differencing
from tests.llm.samples import (
    make_documents_df,
    read_generated_rows,
    make_edge_case_rows,
)


def get_validated_shard_sizes(assignments, rows):
    """Check that rows are preserved, slots contiguous and duplicates co-located; return bytes per shard."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert Counter(row[:3] for row in assignments) == expected
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_content[row.size, row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_content.values())
    return shard_sizes


def test_generated_documents_are_balanced_across_sixteen_shards(spark, medium_dir):
    assignments = queries.balanced_shards(spark, medium_dir).collect()
    shard_sizes = get_validated_shard_sizes(
        assignments, read_generated_rows(medium_dir)
    )
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.001 * min(shard_sizes.values())
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}


def test_largest_differencing_beats_greedy_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(
        np.bincount(assign_by_largest_differencing(sizes, [0, 0]), sizes)
    ) == [14, 16]
    assert sorted(
        np.bincount(assign_by_largest_differencing(sizes, [0, 0, 0]), sizes)
    ) == [8, 11, 11]


def test_largest_differencing_balances_uneven_initial_loads():
    sizes = Random(0).choices(range(1, 100), k=500)
    initial_loads = [900, 0, 300, 0]
    assert (
        np.ptp(
            np.bincount(assign_by_largest_differencing(sizes, initial_loads), sizes)
            + initial_loads
        )
        <= 1
    )


def test_shards_stay_balanced_with_groups_larger_than_a_block(spark):
    rng = Random(0)
    rows = [(n, str(n).ljust(rng.randint(5, 200))) for n in range(4_000)]
    rows += [(5_000 + n, "copy" * 100 + str(n % 3)) for n in range(450)]
    assignments = assign_shards(
        make_documents_df(spark, rows), shards=4, block_size=200
    ).collect()
    shard_sizes = get_validated_shard_sizes(assignments, rows).values()
    assert max(shard_sizes) < 1.002 * min(shard_sizes)


def test_hot_key_gets_dedicated_shard(spark):
    rows = [
        (n, "hot".ljust(30) if n % 3 == 0 else str(n).ljust(30)) for n in range(3_000)
    ]
    assignments = assign_shards(
        make_documents_df(spark, rows), shards=8, block_size=500
    ).collect()
    *other_sizes, hot_shard_size = sorted(
        get_validated_shard_sizes(assignments, rows).values()
    )
    assert hot_shard_size == 31 * 1_000 and other_sizes[-1] < 1.02 * other_sizes[0]


def test_handles_edge_case_rows_and_more_shards_than_groups(spark):
    get_validated_shard_sizes(
        assign_shards(make_documents_df(spark, make_edge_case_rows()), 32).collect(),
        make_edge_case_rows(),
    )


def test_supports_custom_grouping_key(spark):
    docs_df = make_documents_df(spark, [(n, str(n)) for n in range(100, 160)])
    assignments = assign_shards(
        docs_df, 3, group=F.nullif(F.col("doc_id") % 3, F.lit(0))
    ).collect()
    assert (
        len({(row.doc_id % 3, row.shard) for row in assignments})
        == len({r.shard for r in assignments})
        == 3
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
