"""Quality rules, applied as a cascade that stops at the first rule to reject a document.

Each rule's cost and rejection rate are profiled on a sample, and the rules run in descending order
of rejections per second. The order affects only the runtime and which rule is reported, never
whether a document is kept. Only one row per rule and task is shuffled.

Words are delimited by ASCII whitespace. A null text has no words.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscore.llm.corpus import (
    sample_documents,
    repartition_documents,
    select_texts,
    text_or_empty,
)
from stayscore.llm.workers import Batches, map_batches, slice_batches, make_text_udf

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
NON_LETTERS = (digits + punctuation).encode()
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
MIN_WORDS = 50
SAMPLED_DOCUMENTS = 1_000


class TextMetrics:
    """Lazily computed quality metrics for a single text."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    def count(self, characters: bytes) -> int:
        """Count the occurrences of any of the given ASCII characters."""
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.text.decode(errors="replace")) - self.count(WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated trigrams, including first occurrences."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        return len({start + offset for start in starts for offset in range(3)})


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns true if a document should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


def _has_repeated_lines(text: TextMetrics) -> bool:
    repeated_bytes = sum(map(len, text.lines)) - sum(map(len, set(text.lines)))
    return text.n_dup_lines > 0.3 * len(text.lines) and repeated_bytes > 0.2 * len(
        text.text
    )


def _has_few_alphabetic_words(text: TextMetrics) -> bool:
    return len(text.text.translate(None, NON_LETTERS).split()) < 0.8 * text.n_words


def _has_excessive_uppercase(text: TextMetrics) -> bool:
    n_upper = text.count(ascii_uppercase.encode())
    return n_upper > 0.3 * text.word_chars and n_upper > text.count(
        ascii_lowercase.encode()
    )


def _has_dominant_word(text: TextMetrics) -> bool:
    return max(Counter(text.words).values(), default=0) > 0.3 * text.n_words


BASE_RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule("repeated_phrases", lambda text: 2 * text.n_repeat_words > text.n_words),
)
# The thresholds for word length, symbols, lines and letters follow Rae et al. (2021), appendix A.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "word_length",
        lambda text: not 3 * text.n_words <= text.word_chars <= 10 * text.n_words,
    ),
    Rule("symbols", lambda text: text.n_symbols > 0.1 * text.n_words),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("few_real_words", _has_few_alphabetic_words),
    Rule("shouted", _has_excessive_uppercase),
    Rule("dominant_word", _has_dominant_word),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = SAMPLED_DOCUMENTS,
) -> DataFrame:
    """Profile each rule independently on a sample.

    Returns one row per ``rule`` with the ``documents`` and ``rejected`` counts and CPU ``seconds``.
    """

    def profile_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for rule in rules:
                start_time = time.thread_time()
                n_rejected = sum(rule.rejects(TextMetrics(text)) for text in texts)
                yield [
                    [rule.name],
                    [len(texts)],
                    [n_rejected],
                    [time.thread_time() - start_time],
                ]

    schema = "rule string, documents bigint, rejected bigint, seconds double"
    stats = map_batches(
        sample_documents(select_texts(docs), sample_size).select("text"),
        profile_batches,
        schema,
    )
    return stats.groupBy("rule").agg(
        *[F.sum(name).alias(name) for name in stats.columns[1:]]
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = SAMPLED_DOCUMENTS,
) -> list[Rule]:
    """Sort the rules by rejections per second, descending.

    Rules that rejected nothing come last, cheapest first.
    """
    sort_keys = {
        row.rule: (-row.rejected / max(row.seconds, 1e-9), row.seconds)
        for row in profile_rules(docs, rules, sample_size).collect()
    }
    return sorted(rules, key=lambda rule: sort_keys.get(rule.name, (0, 0)))


def find_rejecting_rule(cascade: Sequence[Rule], text: TextMetrics) -> str | None:
    """Return the name of the first rule that rejects the text, or None. Later rules are skipped."""
    return next((rule.name for rule in cascade if rule.rejects(text)), None)


def evaluate_quality(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, ``REPORTED_METRICS`` and ``rejected_by`` (null if it passes).

    The result depends only on a row's full text, not its id, so duplicates get the same result.
    """

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        values = [getattr(metrics, name) for name in REPORTED_METRICS]
        return *values, find_rejecting_rule(cascade, metrics)

    fields = ", ".join(f"{name}: bigint" for name in REPORTED_METRICS)
    quality_udf = make_text_udf(
        docs.sparkSession, evaluate_text, f"struct<{fields}, rejected_by: string>"
    )
    texts = repartition_documents(select_texts(docs))
    return texts.select("doc_id", quality_udf(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_rejected(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, with all columns. Metrics are computed on demand."""
    rejection_udf = make_text_udf(
        docs.sparkSession,
        lambda text: find_rejecting_rule(cascade, TextMetrics(text)),
        "string",
    )
    return repartition_documents(docs).filter(rejection_udf(text_or_empty()).isNull())
