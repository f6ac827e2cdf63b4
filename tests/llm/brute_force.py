"""Brute-force reference implementations used to verify the Spark deduplication jobs."""

import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

from stayscore.llm.span_dedup import SpanConfig

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def normalise_text(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def shingles(text: str | None, width: int) -> set[tuple]:
    words = WORD.findall(normalise_text(text))
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_near_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    """Cluster rows by exact pairwise Jaccard similarity.

    Return each row's ID, its shingle count and the minimum ID in its connected component.
    """
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in doc_shingles for j in inverted_index[shingle]
        )
        for j, overlap in overlaps.items():
            if j not in groups[i] and 5 * overlap >= 4 * (
                len(doc_shingles) + len(shingle_sets[j]) - overlap
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(doc_shingles), min_id)
        for row, doc_shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace. Assumes no leading whitespace."""
    result = [""]
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        result[-1] += word + whitespace
        if "\n" in whitespace or word.rstrip("\"')]").endswith((".", "!", "?")):
            result.append("")
    return [sentence for sentence in result if sentence]


def remove_duplicate_spans(
    rows: list[tuple], config: SpanConfig = SpanConfig()
) -> dict[int, str]:
    """Return texts by document ID, keeping only the first occurrence of each span in ID order."""

    def is_long_enough(window: list[tuple]) -> bool:
        word_count = sum(map(len, window))
        required_words = (
            config.min_words if len(window) >= config.sentences else config.enough_words
        )
        return word_count >= required_words

    def extract_spans(sentence_words: list[tuple]) -> list[tuple[tuple, range]]:
        """Return each span's content and word positions: sentence windows first, then fragments."""
        spans, words = [], []
        for start, sentence in enumerate(sentence_words):
            for end in range(start + 1, len(sentence_words) + 1):
                window = sentence_words[start:end]
                if is_long_enough(window[1:]) and is_long_enough(window[:-1]):
                    break
                if is_long_enough(window):
                    spans.append(
                        (
                            tuple(window),
                            range(len(words), len(words) + sum(map(len, window))),
                        )
                    )
            words += sentence
        fragment_size = config.enough_words
        region_size = config.enough_words + config.spare_words
        enclosing_starts = {
            i
            for _, positions in spans
            for i in range(positions.stop + 1 - region_size, positions.start)
        }
        uncovered_starts = set(range(len(words) - region_size + 1)) - enclosing_starts
        fragment_starts = {
            min(range(i, i + config.spare_words + 1), key=words.__getitem__)
            for i in uncovered_starts
        }
        spans += [
            (tuple(words[i : i + fragment_size]), range(i, i + fragment_size))
            for i in sorted(fragment_starts)
        ]
        return spans

    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        duplicate_positions = set()
        for content, positions in extract_spans(
            [tuple(WORD.findall(sentence)) for sentence in sentences(text)]
        ):
            duplicate_positions.update(positions if content in seen else ())
            seen.add(content)
        raw_words = re.findall(r"\S+\s*", text, re.ASCII)
        prefix = text[: len(text) - len("".join(raw_words))]
        deduplicated[doc_id] = prefix + "".join(
            word for i, word in enumerate(raw_words) if i not in duplicate_positions
        )
    return deduplicated
