"""Classify URLs by site rules, falling back to a weighted vocabulary when no rule matches."""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.llm.runtime import with_arrow_columns

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags an adult, gambling or spam site.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "cialis",
    "hentai",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Terms that also have benign uses. The rarer those uses, the higher the weight.
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "cheap": 0.4,
    "crack": 0.5,
    "dating": 0.5,
    "escort": 0.7,
    "farm": 0.3,
    "free": 0.3,
    "jackpot": 0.7,
    "keygen": 0.8,
    "loans": 0.5,
    "nude": 0.7,
    "online": 0.3,
    "payday": 0.6,
    "pills": 0.7,
    "poker": 0.7,
    "sex": 0.7,
    "slots": 0.6,
    "spam": 0.7,
    "track": 0.5,
    "win": 0.4,
    "x": 0.3,
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LETTERS = re.compile(r"[^\W\d_]+")


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by any strict term, or by at least ``min_soft_terms`` distinct soft terms with
    a total weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


def _words(text: str) -> str:
    return " ".join(_LETTERS.findall(unquote(text).casefold()))


class TermMatcher:
    """Finds all terms of a vocabulary in one Aho-Corasick pass over a URL."""

    def __init__(self, vocabulary: Vocabulary):
        self._strict = set(map(_words, vocabulary.strict))
        self._weights = {
            _words(term): weight for term, weight in vocabulary.soft.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._weights.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def terms(self, url: str) -> set[str]:
        """Find terms that form a whole word, alone or concatenated: ``freebets``, not ``essex``."""
        if not len(self._automaton):
            return set()
        text = f" {_words(url)} "
        spans = [
            (last + 1 - len(term), last + 1)
            for last, term in self._automaton.iter(text)
        ]
        valid_starts = {start for start, _ in spans if text[start - 1] == " "}
        for start, end in spans:
            if start in valid_starts:
                valid_starts.add(end)
        valid_ends = {end for _, end in spans if text[end] == " "}
        for start, end in reversed(spans):
            if end in valid_ends:
                valid_ends.add(start)
        return {
            text[start:end]
            for start, end in spans
            if start in valid_starts and end in valid_ends
        }

    def __call__(self, urls: pa.Array) -> tuple[list, ...]:
        matches = [self.terms(url or "") for url in urls.to_pylist()]
        soft_matches = [sorted(terms - self._strict) for terms in matches]
        return (
            [",".join(sorted(terms)) for terms in matches],
            [len(terms & self._strict) for terms in matches],
            [len(terms) for terms in soft_matches],
            [round(sum(map(self._weights.get, terms)), 9) for terms in soft_matches],
        )


def _longest_matching_rule(
    rules: Sequence[SiteRule], value_by_rule: Mapping[SiteRule, str]
) -> Column:
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        case_expr = case_expr.when(
            host_matches & F.col("path").startswith(rule.path), value_by_rule[rule]
        )
    return case_expr


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Add a ``verdict`` for each row's ``url``, plus columns explaining it, without a shuffle.

    The longest ``rule`` matching ``host`` and ``path`` applies, with ties broken by list order.
    If none matches, the verdict is based on the vocabulary ``terms`` in the percent-decoded URL,
    summarized in ``n_strict``, ``n_soft`` and ``soft_weight``. A URL that is null or lacks ``://``
    has an empty host and path. Duplicate rows are kept and get the same verdict.
    """
    vocabulary = vocabulary or Vocabulary()
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_df = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    match_schema = "terms string, n_strict int, n_soft int, soft_weight double"
    matched_df = with_arrow_columns(
        parsed_df, TermMatcher(vocabulary), match_schema, ["url"]
    )
    blocked_by_terms = (F.col("n_strict") > 0) | (
        (F.col("n_soft") >= vocabulary.min_soft_terms)
        & (F.col("soft_weight") >= vocabulary.min_soft_weight)
    )
    rule_verdict = _longest_matching_rule(rules, {rule: rule.verdict for rule in rules})
    return matched_df.withColumns(
        {
            "rule": _longest_matching_rule(
                rules, {rule: rule.host + rule.path for rule in rules}
            ),
            "verdict": F.coalesce(
                rule_verdict, F.when(blocked_by_terms, BLOCK).otherwise(ALLOW)
            ),
        }
    )
