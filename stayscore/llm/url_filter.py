"""URL filtering with explicit allow/block rules, falling back to a weighted term blocklist."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscore.errors import ConfigurationError
from stayscore.llm.corpus import ascii_lower
from stayscore.llm.workers import prepare_workers
from stayscore.sources.tables import require_columns

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Adult, gambling and drug terms that have no benign use in a URL.
STRICT_TERMS = ("casino", "cialis", "hentai", "porn", "porno", "viagra", "xxx")
# Terms that are common on such sites and link farms, but also appear in benign URLs.
SOFT_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "bonus",
    "cheap",
    "dating",
    "escort",
    "farm",
    "free",
    "jackpot",
    "loans",
    "nude",
    "pills",
    "poker",
    "sex",
    "slots",
    "spam",
    "track",
    "webcam",
    "win",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or self.host != self.host.lower():
            raise ConfigurationError(
                f"{self} needs {ALLOW} or {BLOCK}, and a host in lower case"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks URLs with a strict term, or whose distinct soft terms total at least ``soft_limit``.

    URLs are percent-decoded and matched case-insensitively. A term matches only if it has no
    adjacent letters, so ``sex`` matches ``sex4u`` but not ``essex``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SOFT_TERMS, 1.0)
    )
    soft_limit: float = 2.0

    def hits(self, url: Column) -> Column:
        """Return a URL's distinct ``strict_terms`` and ``soft_terms``, and its ``soft_weight``."""
        strict_terms = {term.lower() for term in self.strict}
        weights = {term.lower(): weight for term, weight in self.soft.items()}
        list_type = pa.list_(pa.string())
        fields = {
            "strict_terms": list_type,
            "soft_terms": list_type,
            "soft_weight": pa.float64(),
        }
        arrow_type = pa.struct(fields)

        def summarize(matches: set[str]) -> tuple:
            soft_hits = sorted(term for term in matches if term in weights)
            return (
                sorted(matches & strict_terms),
                soft_hits,
                sum(weights[term] for term in soft_hits),
            )

        def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = ahocorasick.Automaton()
            for term in strict_terms | weights.keys():
                automaton.add_word(term, term)
            automaton.make_automaton()
            for urls in batches:
                yield pa.array(
                    [
                        summarize(_find_terms(automaton, url))
                        for url in urls.to_pylist()
                    ],
                    arrow_type,
                )

        return_type = (
            "strict_terms array<string>, soft_terms array<string>, soft_weight double"
        )
        return F.arrow_udf(match_terms, return_type)(url)


def _find_terms(automaton: ahocorasick.Automaton, url: str | None) -> set[str]:
    if not url or not len(automaton):
        return set()
    padded = f" {unquote(url).lower()} "
    return {
        term
        for end_index, term in automaton.iter(padded, 1, len(padded) - 1)
        if not padded[end_index - len(term)].isalpha()
        and not padded[end_index + 1].isalpha()
    }


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Classify each ``url``, returning ``page_id, host, path, rule, verdict`` and matched terms.

    The longest matching rule takes precedence. Ties go to the longer host, then to a block rule.
    If no rule matches, the blocklist is applied to the full URL. Rules are inlined into the query
    plan, so they should be a small, manually maintained list.

    A URL that is null or lacks ``://`` gets an empty host and path. Rows are classified
    independently, regardless of their id and other columns, so no shuffle is needed.
    """
    require_columns(pages, ["page_id", "url"])
    prepare_workers(pages.sparkSession)
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_df = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
        blocklist.hits(url).alias("hits"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in reversed(sorted_rules)
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    reaches_soft_limit = F.col("hits.soft_weight") >= blocklist.soft_limit
    is_blocklisted = (F.size("hits.strict_terms") > 0) | reaches_soft_limit
    verdict = F.coalesce(best_match[1], F.when(is_blocklisted, BLOCK).otherwise(ALLOW))
    return parsed_df.select(
        "page_id",
        "host",
        "path",
        best_match[0].alias("rule"),
        verdict.alias("verdict"),
        "hits.*",
    )
