"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) counts open sequences by remaining capacity (their *gap*) and
places each piece so as to minimise the sum of the squared counts. This keeps gaps of every size
available, so later pieces can find an exact fit. Gaps left at the end are wasted space, so once
there are enough sequences for all tokens, a new one is opened only if the piece fits nowhere else.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayscore.errors import ConfigurationError
from stayscore.execution import get_parallelism
from stayscore.llm.corpus import repartition_documents, select_texts
from stayscore.llm.tokenizer import ID, encode_to_packed_ids, read_definition
from stayscore.llm.workers import Batches, map_batches

SEQUENCE_TOKENS = 1024
MIN_DOCUMENTS_PER_POOL = 10_000
MAX_DOCUMENTS_PER_POOL = 100_000
SEQUENCES_PER_POOL = 2**32
# Higher than the cost of any open sequence that fits, and lower than that of one that does not.
FALLBACK_COST = 1e18


def tokenize_and_split(
    docs: DataFrame,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise documents, append ``eos_token_id`` and split those longer than ``capacity``.

    The columns are ``doc_id, piece, start, length`` and the packed ``ids``. Only the first piece
    of a document can be shorter than ``capacity``. A null or empty text produces only the EOS
    token. Every row is treated as a document, even if its id is null or duplicated.
    """
    encoded = encode_to_packed_ids(
        repartition_documents(select_texts(docs)),
        read_definition(tokenizer_path),
        eos_token_id,
    )
    num_tokens = F.expr(f"length(ids) div {ID.itemsize}")
    end_offsets = F.sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, F.lit(capacity).cast("bigint")
    )
    length = F.least("end", F.lit(capacity))
    start = F.col("end") - length
    return encoded.select("*", F.posexplode(end_offsets).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", start * ID.itemsize + 1, length * ID.itemsize).alias("ids"),
    )


def pool_count(docs: DataFrame) -> int:
    """Return the number of pools (independently packed partitions), normally one per task.

    A small corpus gets fewer, because each pool leaves a few sequences partly empty. A large corpus
    gets more, to bound the data that a task sorts or reprocesses on retry.
    """
    num_docs = docs.count()
    preferred_pools = min(
        math.ceil(num_docs / MIN_DOCUMENTS_PER_POOL), get_parallelism(docs.sparkSession)
    )
    return max(1, preferred_pools, math.ceil(num_docs / MAX_DOCUMENTS_PER_POOL))


def pack(
    pieces: DataFrame, num_pools: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces are hash-partitioned into ``num_pools`` pools, so each has the same length distribution,
    and streamed through one task per pool, longest first. Only open sequences are held in memory.
    Ties are broken by row hash, so task retries are deterministic. Other columns pass through,
    except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(
        "length", F.xxhash64("*").alias("hash"), F.struct("*").alias("piece")
    )
    # Add a length-only row per piece, sorted first, so a task gets its pool's total in one pass.
    partitioned = (
        rows.withColumn("piece", F.explode(F.array(F.lit(None), "piece")))
        .withColumn("pool", F.pmod("hash", F.lit(num_pools)).cast("int"))
        .repartitionById(num_pools, "pool")
        .sortWithinPartitions(F.col("piece").isNotNull(), F.desc("length"), "hash")
    )

    def pack_partition(batches: Batches) -> Iterator[list]:
        sequences, total_tokens = None, 0
        for input_batch in batches:
            num_length_rows = input_batch["piece"].null_count
            total_tokens += sum(
                input_batch["length"][:num_length_rows].drop_null().to_pylist()
            )
            if not len(batch := input_batch[num_length_rows:]):
                continue
            sequences = sequences or OpenSequences(capacity, total_tokens)
            lengths = batch["length"].to_pylist()
            sequence_idx, offsets = np.array(
                [sequences.place(length) for length in lengths]
            ).T
            base_ids = batch["pool"].to_numpy().astype(np.int64) * SEQUENCES_PER_POOL
            yield [*batch["piece"].flatten(), base_ids + sequence_idx, offsets]

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    return map_batches(partitioned.drop("hash"), pack_partition, schema.toNullable())


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ``pieces`` metadata."""
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )


class OpenSequences:
    """Track partly filled sequences by remaining capacity, for a pool of ``total_tokens``."""

    def __init__(self, capacity: int, total_tokens: int) -> None:
        self._capacity = capacity
        self._needed = math.ceil(total_tokens / capacity)
        self._opened = 0
        self._with_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or enters each gap size. Empty and
        # full sequences are not counted.
        self._leaving = np.append(np.full(capacity, np.inf), 0)
        self._entering = np.append(0.0, np.ones(capacity - 1))

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and offset. Ties go to the tightest fit."""
        if not length or not 0 < length <= self._capacity:
            raise ConfigurationError(
                f"cannot pack {length} tokens into {self._capacity}"
            )
        costs = self._leaving[length:] + self._entering[: self._capacity - length + 1]
        remaining = int(costs.argmin())
        gap = remaining + length
        if gap == self._capacity:
            sequence_idx = self._opened
            self._opened += 1
            if self._opened >= self._needed:
                self._leaving[gap] = FALLBACK_COST
        else:
            sequence_idx = self._with_gap[gap].pop()
            self._recount(gap)
        if remaining:
            self._with_gap[remaining].append(sequence_idx)
            self._recount(remaining)
        return sequence_idx, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else np.inf
        self._entering[gap] = 1 + 2 * count
