"""Near-duplicate detection using LSH banding of min-max hash signatures.

1. Documents with the same shingle set collapse into one *node*, so duplicates add no further work.
2. Nodes whose signatures match in a band share a *bucket*.
3. The smallest node of each bucket (the *pivot*) is compared with the others, which connects most
   groups, however large, in time linear in their size.
4. In buckets that still span several components, every node outside the largest is compared with
   all nodes of other components. Bucket size is not capped, so no candidate is lost. Each pair is
   compared in only one of its buckets, and the parity filter prunes the candidates around a large
   group that fall just below the threshold.

Comparisons run as a block nested loop join, with the ``meeting`` column as the block id. A bounded
build side (``hosts``) is held in memory while the probe side (``visitors``) is streamed. Sketches
are compared first to generate candidate pairs, which are then verified on the full shingle sets.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.execution import stored
from stayscore.llm.components import connected_components
from stayscore.llm.corpus import ROW_KEY, row_key, repartition_documents, select_texts
from stayscore.llm.minmax_hash import SKETCH_TYPE, JaccardSimilarity
from stayscore.llm.sieve import BloomPrefilter, prefiltered_join, prefiltered_anti_join
from stayscore.llm.workers import (
    Batches,
    rows_to_columns,
    map_batches,
    batches_to_rows,
    make_text_udf,
)
from stayscore.sources.storage import scratch_folder

SIGNATURES_PER_BLOCK = 1_024
TEXTS_PER_BLOCK = 256
CANDIDATES_SCHEMA = f"meeting bigint, node bigint, component bigint, row_key {ROW_KEY}, hosts array<bigint>"


def near_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the smallest id in the row's connected component of similar texts, including
    its own, and the row is kept if that is its id. Texts that are null or have no words match
    nothing. Sharing an id does not link rows, and all rows with their group's smallest id are kept.
    A row with a null id is kept only if every id in its group is null.
    """
    spark = docs.sparkSession
    key_and_text = [row_key().alias("row_key"), "text"]
    sketch = make_text_udf(spark, similarity.sketch, SKETCH_TYPE)(F.col("text"))
    with scratch_folder(spark) as scratch_dir:
        sketched = (
            repartition_documents(select_texts(docs))
            .select(*key_and_text)
            .withColumn("sketch", sketch)
        )
        rows = stored(sketched.select("row_key", "sketch.*"), scratch_dir)
        nodes = stored(_build_shingle_set_nodes(rows), scratch_dir)
        roots = _ComponentSearch(
            select_texts(docs).select(*key_and_text), nodes, similarity, scratch_dir
        ).components()

        node_components = stored(
            _with_components(nodes.select("node", "set_key", "doc_id"), roots),
            scratch_dir,
        )
        component_ids = node_components.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        groups = node_components.drop("doc_id").join(
            stored(component_ids, scratch_dir), "component"
        )
        doc_id = F.col("row_key.doc_id")
        component_id = F.coalesce("component_id", doc_id)
        return stored(
            rows.join(groups, "set_key", "left").select(
                doc_id,
                "n_shingles",
                component_id.alias("component_id"),
                doc_id.eqNullSafe(component_id).alias("kept"),
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows marked as kept by :func:`near_duplicate_groups`, with all columns."""
    duplicates = near_duplicate_groups(docs, similarity).filter("NOT kept")
    return prefiltered_anti_join(docs, row_key(), duplicates.select("row_key"))


def _build_shingle_set_nodes(rows: DataFrame) -> DataFrame:
    """Assign a node id to each shingle set, with a representative row key and smallest doc id."""
    return (
        rows.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "signature", "parities")
        .agg(F.min("row_key").alias("row_key"), F.min("row_key.doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


class _ComponentSearch:
    """Find the connected components of a corpus, materialising each step to truncate lineage."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        similarity: JaccardSimilarity,
        scratch_dir: str,
    ) -> None:
        self._texts = texts
        self._nodes = nodes.select(
            "node", "row_key", "n_shingles", "signature", "parities"
        )
        self._similarity = similarity
        self._stored = partial(stored, within=scratch_dir)
        self._connect = partial(connected_components, within=scratch_dir)

    def components(self) -> DataFrame:
        """Return ``node`` and ``root`` for every node connected to a smaller one."""
        members = self._bucket_members()
        is_pivot = F.col("node") == F.col("pivot")
        initial_members = members.withColumns(
            {"component": F.col("node"), "travels": is_pivot}
        )
        block_rows = self._seat(initial_members, hosts=~F.col("travels")).drop(
            "band", "parities"
        )
        roots = self._connect(self._links(block_rows, sparingly=False))

        non_pivots = self._stored(
            _with_components(members.filter(~is_pivot & (F.col("size") > 2)), roots)
        )
        unresolved_buckets = self._stored(
            non_pivots.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.max_by("component", "count").alias("largest"),
                F.count("*").alias("components"),
            )
            .filter("components > 1")
        )
        if unresolved_buckets.isEmpty():
            return roots
        is_outside_largest = F.col("component") != F.col("largest")
        unresolved_members = self._stored(
            non_pivots.join(unresolved_buckets, "bucket").withColumn(
                "travels", is_outside_largest
            )
        )
        block_rows = self._seat(unresolved_members, hosts=F.lit(True))
        merged_roots = self._connect(self._links(block_rows, sparingly=True))
        remapped_roots = roots.join(
            merged_roots.toDF("root", "new_root"), "root", "left"
        )
        final_root = F.coalesce("new_root", "root").alias("root")
        return remapped_roots.select("node", final_root).unionByName(merged_roots)

    def _bucket_members(self) -> DataFrame:
        """Return ``bucket, band, node, pivot, size`` for buckets with more than one node."""
        width = self._similarity.band_values
        bands = F.sequence(F.lit(0), F.lit(self._similarity.bands - 1))
        bucket = F.xxhash64(
            "band", F.substring("signature", F.col("band") * width + 1, width)
        )
        banded = self._nodes.select("node", "signature", F.explode(bands).alias("band"))
        entries = banded.select(bucket.alias("bucket"), "band", "node")
        buckets = entries.groupBy("bucket").agg(
            F.min("node").alias("pivot"), F.count("*").alias("size")
        )
        return self._stored(
            prefiltered_join(
                entries, self._stored(buckets.filter("size > 1")), "bucket"
            )
        )

    def _seat(self, members: DataFrame, hosts: Column) -> DataFrame:
        """Assign the sketches of bucket members to comparison blocks.

        Build rows (matching ``hosts``) are hashed to one block. Probe rows (where ``travels`` is
        true) are replicated to every block of their bucket.
        """
        num_blocks = F.ceil(F.col("size") / SIGNATURES_PER_BLOCK)
        build_block = F.pmod(F.xxhash64("node"), num_blocks)
        # A ``seat`` of -1 marks a build row in its own block; other values are blocks to probe.
        first_slot = F.when(hosts, -1).otherwise(0).cast("bigint")
        slots = F.sequence(
            first_slot, F.when(F.col("travels"), num_blocks - 1).otherwise(-1)
        )
        is_probe = F.col("seat") >= 0
        block_id = F.xxhash64(
            "bucket", F.when(is_probe, F.col("seat")).otherwise(build_block)
        )
        return (
            prefiltered_join(self._nodes, members, "node")
            .withColumn("seat", F.explode(slots))
            .withColumns({"meeting": block_id, "visits": is_probe})
            .select(
                "meeting",
                "visits",
                "travels",
                "component",
                "band",
                *self._nodes.columns,
            )
        )

    def _links(self, block_rows: DataFrame, sparingly: bool) -> DataFrame:
        """Generate and verify candidates in each block, and return the edges between components."""
        candidates = self._stored(
            _compare_within_blocks(
                block_rows,
                partial(_generate_candidates, self._similarity, sparingly),
                CANDIDATES_SCHEMA,
            )
            .withColumn("visits", F.size("hosts") > 0)
            .groupBy("meeting", "visits", "node", "component", "row_key")
            .agg(F.array_distinct(F.flatten(F.collect_list("hosts"))).alias("hosts"))
        )
        prefiltered = (
            BloomPrefilter(candidates, "row_key")
            .possible(self._texts)
            .dropDuplicates(["row_key"])
        )
        texts = self._stored(
            prefiltered.join(candidates.select("row_key").distinct(), "row_key")
        )
        candidate_texts = candidates.join(texts, "row_key").drop("row_key")
        return _compare_within_blocks(
            candidate_texts,
            partial(_verify_candidates, self._similarity),
            "a bigint, b bigint",
        )


def _compare_within_blocks(
    block_rows: DataFrame,
    compare: Callable[[list, Iterable], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` per block with a list of build rows and an iterator of probe rows.

    The ``meeting`` column identifies the block, and ``visits`` is true for probe rows.
    """
    columns = block_rows.columns

    def compare_blocks(batches: Batches) -> Iterator[tuple]:
        rows = map(namedtuple("Seat", columns)._make, batches_to_rows(batches))
        for _, block in groupby(rows, attrgetter("meeting")):
            hosts = []
            for is_probe, side_rows in groupby(block, attrgetter("visits")):
                if not is_probe:
                    hosts = list(side_rows)
                elif hosts:
                    yield from compare(hosts, side_rows)

    sorted_rows = block_rows.repartition("meeting").sortWithinPartitions(
        "meeting", "visits", "node"
    )
    return map_batches(
        sorted_rows, lambda batches: rows_to_columns(compare_blocks(batches)), schema
    )


def _matrix(rows: list[bytes], dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype).reshape(len(rows), -1)


def _generate_candidates(
    similarity: JaccardSimilarity, sparingly: bool, hosts: list, visitors: Iterable
) -> Iterator[tuple]:
    """Yield candidates with similar signatures, keyed by the build row's verification block.

    ``sparingly`` also applies the parity filter, and emits a pair only for its first shared band.
    """
    signatures = _matrix([build_row.signature for build_row in hosts], np.uint8)
    parities = (
        _matrix([build_row.parities for build_row in hosts], np.uint64)
        if sparingly
        else None
    )
    build_fields = [
        (build_row.node, build_row.component, build_row.n_shingles, build_row.travels)
        for build_row in hosts
    ]
    nodes, components, sizes, probe_flags = np.array(build_fields).T
    matched_idx = set()
    for probe_row in visitors:
        size = probe_row.n_shingles
        signature = np.frombuffer(probe_row.signature, np.uint8)
        # If both nodes are on the probe side, only the larger probes, so the pair is compared once.
        should_compare = (components != probe_row.component) & (
            (probe_flags == 0) | (nodes < probe_row.node)
        )
        candidate_idx = np.flatnonzero(should_compare)
        if sparingly:
            probe_parities = np.frombuffer(probe_row.parities, np.uint64)
            candidate_idx = candidate_idx[
                similarity.parities_allow(
                    size, probe_parities, sizes[candidate_idx], parities[candidate_idx]
                )
            ]
            first_bands = similarity.first_shared_band(
                signature, signatures[candidate_idx]
            )
            candidate_idx = candidate_idx[first_bands == probe_row.band]
        candidate_idx = candidate_idx[
            similarity.may_be_alike(
                size, signature, sizes[candidate_idx], signatures[candidate_idx]
            )
        ]
        matched_idx.update(candidate_idx.tolist())
        for block_id, build_nodes in groupby(
            nodes[candidate_idx].tolist(), lambda node: node // TEXTS_PER_BLOCK
        ):
            yield block_id, probe_row.node, probe_row.component, probe_row.row_key, list(
                build_nodes
            )
    for build_row in map(hosts.__getitem__, sorted(matched_idx)):
        yield build_row.node // TEXTS_PER_BLOCK, build_row.node, build_row.component, build_row.row_key, []


def _verify_candidates(
    similarity: JaccardSimilarity, hosts: list, visitors: Iterable
) -> Iterator[tuple]:
    """Verify candidates on full shingle sets. One edge per probe row and component is enough."""
    build_lookup = {
        build_row.node: (
            build_row.component,
            similarity.shingles(build_row.text.encode()),
        )
        for build_row in hosts
    }
    for probe_row in visitors:
        probe_shingles = similarity.shingles(probe_row.text.encode())
        linked_components = set()
        for component, build_shingles in map(build_lookup.__getitem__, probe_row.hosts):
            if component not in linked_components and similarity.are_alike(
                probe_shingles, build_shingles
            ):
                linked_components.add(component)
                yield probe_row.component, component
