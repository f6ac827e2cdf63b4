"""Passage deduplication using a sliding window of sentences.

A sentence ends at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. Every span of a
few consecutive sentences is hashed, the hashes are joined across the corpus, and a sentence is
removed if it belongs to any previously seen span. Spans are compared word by word, so whitespace
differences between sentences are ignored. Only hashes and the affected texts are shuffled.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stayscore.errors import ConfigurationError
from stayscore.execution import stored
from stayscore.llm.corpus import row_key, repartition_documents, select_texts
from stayscore.llm.sieve import BloomPrefilter, prefiltered_join
from stayscore.llm.workers import make_text_udf
from stayscore.sources.storage import scratch_folder
from stayscore.sources.tables import require_columns

SENTENCE_END = re.compile(rb"""[.!?\n](?:(?<=\n)|["')\]]*\s)\s*""")
IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
HASH_BYTES = 16
SPANS_TYPE = "array<struct<hash: binary, start: int, end: int, again: boolean>>"
RANGES_TYPE = "array<struct<start: int, end: int>>"
MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class SpanConfig:
    """Sentence and word count thresholds that define a span.

    A span has ``sentences`` sentences and is extended until it reaches ``min_words``, because short
    sentences can recur by chance. It may have fewer sentences once it reaches ``enough_words``.

    With long sentences, a window of ``enough_words + spare_words`` words may contain no full span.
    A *fragment* of ``enough_words`` words is then hashed as a fallback. This ensures that any
    repeated passage of the window's length (over 50 words by default) is detected, wherever it
    starts and ends.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    spare_words: int = 21

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ConfigurationError(
                "a span needs sentences >= 1, 1 <= min_words <= enough_words"
            )
        if self.spare_words < 0:
            raise ConfigurationError("spare_words cannot be negative")

    def spans(self, text: bytes) -> list[tuple[bytes, int, int, bool]]:
        """Return each span's hash, its byte offsets, and whether it occurred earlier in the text.

        Overlapping duplicates are merged, so a highly repetitive text produces few spans.
        """
        spans, seen = [], set()
        for digest, start, end in self._hashed(text):
            if is_duplicate := digest in seen:
                _, prev_start, prev_end, prev_is_duplicate = spans[-1]
                if prev_is_duplicate and prev_start <= start <= prev_end:
                    spans.pop()
                    start, end = prev_start, max(end, prev_end)
            spans.append((digest, start, end, is_duplicate))
            seen.add(digest)
        return spans

    def _hashed(self, text: bytes) -> Iterator[tuple[bytes, int, int]]:
        text_start = len(text) - len(text.lstrip())
        ends = {match.end() for match in SENTENCE_END.finditer(text, text_start)}
        boundaries = sorted({text_start, *ends, len(text)})
        sentences = [
            text[start:end].split() for start, end in zip(boundaries, boundaries[1:])
        ]
        hashes = b"".join(
            [xxh3_128_digest(b" ".join(sentence)) for sentence in sentences]
        )
        word_offsets = [0, *accumulate(map(len, sentences))]

        spans = self._runs(word_offsets)
        for start, end in spans:
            digest = xxh3_128_digest(hashes[HASH_BYTES * start : HASH_BYTES * end])
            yield digest, boundaries[start], boundaries[end]
        if window_starts := self._bare_stretches(spans, word_offsets):
            yield from self._fragments(
                text, list(chain.from_iterable(sentences)), window_starts
            )

    def _runs(self, word_offsets: list[int]) -> list[tuple[int, int]]:
        """Return the shortest span starting at each sentence and the shortest ending at it.

        ``word_offsets`` holds the word count before each sentence, followed by the total count.
        """
        spans = set()
        for i, offset in enumerate(word_offsets):
            end = max(
                i + self.sentences, bisect_left(word_offsets, offset + self.min_words)
            )
            start = min(
                i - self.sentences,
                bisect_right(word_offsets, offset - self.min_words) - 1,
            )
            spans.add(
                (i, min(end, bisect_left(word_offsets, offset + self.enough_words)))
            )
            spans.add(
                (
                    max(
                        start,
                        bisect_right(word_offsets, offset - self.enough_words) - 1,
                    ),
                    i,
                )
            )
        return sorted(
            (start, end)
            for start, end in spans
            if start >= 0 and end < len(word_offsets)
        )

    def _bare_stretches(
        self, spans: list[tuple[int, int]], word_offsets: list[int]
    ) -> list[range]:
        """Return the starting word indices of windows that have no span strictly inside them."""
        window_size = self.enough_words + self.spare_words
        spans_by_end = sorted(
            (word_offsets[end], word_offsets[start]) for start, end in spans
        )
        window_starts, cursor = [], 0
        for end, start in [*spans_by_end, (word_offsets[-1], 0)]:
            if end - cursor >= window_size:
                window_starts.append(range(cursor, end - window_size + 1))
                cursor = end - window_size + 1
            cursor = max(cursor, start)
        return window_starts

    def _fragments(
        self, text: bytes, words: list[bytes], window_starts: list[range]
    ) -> Iterator[tuple[bytes, int, int]]:
        """Yield the hash and byte offsets of each window's fragment, selected by winnowing.

        A fragment starts at the lexicographically smallest word that lets it fit in the window.
        This depends only on the window's content, so all copies of a window select the same
        fragment, as do most neighbouring windows (Schleimer et al., 2003).
        """
        is_space = IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
        byte_offsets = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
        )
        prev_start = None
        for i in chain.from_iterable(window_starts):
            candidates = words[i : i + self.spare_words + 1]
            start = i + candidates.index(min(candidates))
            if start != prev_start:
                prev_start, end = start, start + self.enough_words
                digest = xxh3_128_digest(b" ".join(words[start:end]))
                yield digest, byte_offsets.item(start), byte_offsets.item(end)


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``removed`` byte ranges.

    The first occurrence of a span is the earliest in the document with the smallest id, nulls last.
    Rows that share that id all count as first. A span is removed with its trailing whitespace.
    Null and empty texts are unchanged, and a duplicate document may end up empty.
    """
    require_columns(docs, ["doc_id", "text"])
    deduplicated = _with_deduplicated_text(docs.select("doc_id", "text"), config)
    return deduplicated.select("row_key.doc_id", "text", "removed")


def drop_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Deduplicate spans as in :func:`remove_repeated_spans`, preserving all input columns.

    Documents that have all their words removed are dropped.
    """
    deduplicated = _with_deduplicated_text(docs, config)
    retained = deduplicated.filter(
        (F.size("removed") == 0) | F.col("text").rlike(r"\S")
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    return retained.select(updated_row.alias("row")).select("row.*")


def _with_deduplicated_text(docs: DataFrame, config: SpanConfig) -> DataFrame:
    removals = _find_removal_ranges(docs, config)
    rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    prefilter = BloomPrefilter(removals, "row_key")
    candidates = prefilter.possible(rows).join(removals, "row_key", "left")
    text = F.col("row.text").cast("string")
    removed = F.col("removed")
    return candidates.unionByName(
        prefilter.impossible(rows), allowMissingColumns=True
    ).select(
        "row_key",
        "row",
        F.when(removed.isNull(), text)
        .otherwise(_remove_ranges(text, removed))
        .alias("text"),
        F.coalesce(removed, F.array().cast(RANGES_TYPE)).alias("removed"),
    )


def _find_removal_ranges(docs: DataFrame, config: SpanConfig) -> DataFrame:
    """Return ``row_key`` and the merged ``removed`` ranges for rows with duplicate spans."""
    spans_udf = make_text_udf(docs.sparkSession, config.spans, SPANS_TYPE)
    texts = repartition_documents(select_texts(docs))
    with scratch_folder(docs.sparkSession) as scratch:
        hashed = texts.select(
            row_key().alias("row_key"), spans_udf(F.col("text")).alias("spans")
        )
        spans = stored(hashed, scratch).select("row_key", F.inline("spans"))
        rank = F.coalesce("row_key.doc_id", F.lit(MAX_DOC_ID))
        first_in_doc = spans.filter("NOT again")
        duplicate_hashes = (
            first_in_doc.groupBy("hash")
            .agg(F.min(rank).alias("first_rank"), F.count("*").alias("rows"))
            .filter("rows > 1")
            .drop("rows")
        )
        cross_doc_dups = prefiltered_join(
            first_in_doc, stored(duplicate_hashes, scratch), "hash"
        ).filter(rank > F.col("first_rank"))
        duplicates = cross_doc_dups.drop("first_rank").unionByName(
            spans.filter("again")
        )
        ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges")
        ranges_by_row = duplicates.groupBy("row_key").agg(ranges)
        return stored(_merge_ranges(ranges_by_row))


def _merge_ranges(ranges_by_row: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges.

    With starts and ends sorted independently, a gap occurs where an end precedes the next start.
    """
    bounds = ranges_by_row.select(
        "row_key",
        F.col("ranges.start").alias("starts"),
        F.sort_array("ranges.end").alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (F.get("ends", i - 1) < start)
    )
    ends = F.filter(
        "ends", lambda end, i: F.ifnull(end < F.get("starts", i + 1), F.lit(True))
    )
    return bounds.select(
        "row_key", F.arrays_zip(starts, ends).cast(RANGES_TYPE).alias("removed")
    )


def _remove_ranges(text: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], F.octet_length(text))

    def extract_segments(data: Column) -> Column:
        segments = F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
        return segments.cast("array<string>")

    # Bind the text to a lambda variable so it is cast to binary once rather than once per range.
    return F.array_join(
        F.transform(F.array(text.cast("binary")), extract_segments)[0], ""
    )
