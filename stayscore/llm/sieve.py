"""Bloom-filtered joins that avoid shuffling the unmatched rows of a large table.

A Bloom filter over the lookup table's join keys is applied at scan time. It is capped at
``MAX_FILTER_WORDS`` 64-bit words, so it can always be broadcast. Beyond roughly 40 million keys,
more and more false positives reach the downstream shuffle join, which still gives an exact result.
The filter is skipped entirely if most rows would pass it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 2**22
# Each broadcast row has several words of overhead, so store a block of words per row.
WORDS_PER_BLOCK = 16
KEYS_PER_WORD = 4
# At this many keys per word, the false positive rate is about 50%.
SATURATION_KEYS_PER_WORD = 32


class BloomPrefilter:
    """Splits rows by whether their ``key`` column may occur in a materialised ``lookup`` table."""

    def __init__(self, lookup: DataFrame, key: str) -> None:
        key_hash = f"xxhash64(`{key}`)"
        n_keys = lookup.agg(F.approx_count_distinct(F.expr(key_hash))).first()[0]
        n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        self._is_useful = n_keys < SATURATION_KEYS_PER_WORD * n_words
        word_index = f"int(pmod({key_hash} >> 18, {n_words}))"
        block, offset = (
            F.expr(f"{word_index} {operator} {WORDS_PER_BLOCK}")
            for operator in ("div", "%")
        )
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int({key_hash} >> {shift} & 63))"
                for shift in (0, 6, 12)
            )
        )
        key_masks = lookup.select(
            block.alias("_block"), offset.alias("place"), mask.alias("bits")
        )
        word_aggs = [
            F.expr(f"bit_or(if(place = {i}, bits, 0L))") for i in range(WORDS_PER_BLOCK)
        ]
        self._filter = key_masks.groupBy("_block").agg(
            F.array(*word_aggs).alias("_words")
        )
        all_bits_set = F.get("_words", offset).bitwiseAND(mask) == mask
        self._passes = (block == F.col("_block")) & all_bits_set

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the candidate rows: all matches plus any false positives."""
        return self._joined(rows, "left_semi") if self._is_useful else rows

    def impossible(self, rows: DataFrame) -> DataFrame:
        """Return the rows that the filter rejects, which are guaranteed to have no match."""
        return self._joined(rows, "left_anti") if self._is_useful else rows.limit(0)

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(F.broadcast(self._filter), self._passes, how)


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or semi-join a large table to a materialised ``lookup`` that matches few rows."""
    return BloomPrefilter(lookup, key).possible(rows).join(lookup, key, how)


def prefiltered_anti_join(
    df: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Return rows whose ``key`` is not in ``excluded_keys``, a materialised single-column table."""
    rows = df.select(key.alias("key"), F.struct("*").alias("row"))
    excluded_keys = excluded_keys.toDF("key")
    prefilter = BloomPrefilter(excluded_keys, "key")
    false_positives = prefilter.possible(rows).join(excluded_keys, "key", "left_anti")
    return prefilter.impossible(rows).unionByName(false_positives).select("row.*")
