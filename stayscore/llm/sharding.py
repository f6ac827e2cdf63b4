"""Size-balanced sharding that co-locates groups of documents.

The largest differencing method of Karmarkar and Karp (1982) starts with a partial partition for
each group. It repeatedly merges the two with the largest spread, pairing the largest shard of one
with the smallest of the other, until one partition remains.

Each task runs this on one block of groups. A group that is too large for its block cannot be
balanced there, so heavy groups are assigned first, using the same method. Every block is then
seeded with its share of their imbalance as an additional partial partition.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.errors import ConfigurationError
from stayscore.execution import stored, get_parallelism
from stayscore.llm.corpus import text_or_empty
from stayscore.llm.workers import prepare_workers
from stayscore.operators.ordering import SLICE, with_running_totals
from stayscore.sources.tables import require_columns

GROUPS_PER_SHARD_AND_BLOCK = 1_000
# A group is heavy if it exceeds this fraction of the bytes one block contributes to one shard.
HEAVY_GROUP_FRACTION = 1 / 4


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id, size, text_crc32``, ``shard`` and 0-based ``slot`` in the shard.

    A row's size is its text length in UTF-8 bytes plus one for a separator; null counts as empty.
    Rows with the same ``group`` key (the text by default) share a shard, and null keys form one
    group. A group larger than the average shard size gets its own shard. Rows with null or
    duplicate ids get slots like any other. Each task balances about ``block_size`` groups, using
    only their sizes.
    """
    require_columns(docs, ["doc_id", "text"])
    block_size = block_size or GROUPS_PER_SHARD_AND_BLOCK * shards
    if shards < 1 or block_size * HEAVY_GROUP_FRACTION < 4 * shards:
        raise ConfigurationError(
            f"cannot balance {shards} shards in blocks of {block_size} groups"
        )
    prepare_workers(docs.sparkSession)
    text = text_or_empty().cast("binary")
    group_key = text if group is None else F.to_json(F.array(group))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("bigint"),
            (F.length(text).cast("bigint") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            # Hash collisions are harmless: the colliding groups just share a shard.
            F.xxhash64(group_key).alias("group"),
        )
    )
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes")))
    assigned = rows.join(_balance(groups, shards, block_size).drop("bytes"), "group")
    sort_cols = ["doc_id", "group", "size", "text_crc32"]
    n_slices = math.ceil(4 * get_parallelism(docs.sparkSession) / shards) + 1
    sliced = stored(
        assigned.withColumn(SLICE, F.pmod(F.xxhash64(*sort_cols), F.lit(n_slices)))
    )
    numbered = with_running_totals(sliced, ["shard"], sort_cols, {"rows": F.lit(1)})
    slot = (F.col("running_rows") - 1).alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot)


def _balance(groups: DataFrame, shards: int, block_size: int) -> DataFrame:
    """Add a ``shard`` column to a DataFrame of ``group`` and ``bytes``."""
    n_groups, total_bytes, max_bytes = groups.agg(
        F.count("*"), F.sum("bytes"), F.max("bytes")
    ).first()
    n_blocks = max(1, math.ceil(n_groups / block_size))
    threshold = HEAVY_GROUP_FRACTION * (total_bytes or 0) / (n_blocks * shards)
    if n_blocks == 1 or max_bytes <= threshold:
        return _balance_blocks(groups, n_blocks, [0] * shards)
    heavy = stored(
        _balance(groups.filter(F.col("bytes") > threshold), shards, block_size)
    )
    loads = dict(heavy.groupBy("shard").agg(F.sum("bytes")).collect())
    block_loads = [loads.get(shard, 0) / n_blocks for shard in range(shards)]
    return heavy.unionByName(
        _balance_blocks(
            groups.filter(F.col("bytes") <= threshold), n_blocks, block_loads
        )
    )


def _balance_blocks(
    groups: DataFrame, n_blocks: int, loads: Sequence[float]
) -> DataFrame:
    def balance_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "bytes"]).sort_by("group")
        return block.append_column(
            "shard", [assign_by_largest_differencing(block["bytes"].to_pylist(), loads)]
        )

    bucketed = groups.withColumn("block", F.pmod("group", F.lit(n_blocks)))
    return bucketed.groupBy("block").applyInArrow(
        balance_block, "group bigint, bytes bigint, shard int"
    )


def assign_by_largest_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> np.ndarray:
    """Assign each item to a shard by largest differencing, given the shards' initial ``loads``."""
    n_shards = len(loads)

    def make_heap_entry(
        subsets: list[tuple[float, list[int]]], tiebreaker: int
    ) -> tuple:
        """Build a heap entry from a partial partition's non-empty subsets, sorted largest first."""
        subsets.sort(key=lambda subset: -subset[0])
        min_load = subsets[-1][0] if len(subsets) == n_shards else 0
        return min_load - subsets[0][0], tiebreaker, subsets

    # Initial loads are added as sentinel items -1, -2, ..., which identify each subset's shard.
    heap = [make_heap_entry([(size, [item])], item) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, [~shard]) for shard, load in enumerate(loads)], -1)
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        n_empty = n_shards - len(first)
        for i, (size, items) in enumerate(second[n_empty:], 1):
            other_size, other_items = first[-i]
            shorter, longer = sorted((items, other_items), key=len)
            longer.extend(shorter)
            first[-i] = other_size + size, longer
        heapq.heappush(heap, make_heap_entry(first + second[:n_empty], tiebreaker))

    assignments = np.empty(len(sizes), np.int32)
    for _, items in heap[0][2]:
        assignments[[item for item in items if item >= 0]] = ~min(items)
    return assignments
