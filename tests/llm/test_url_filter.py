"""Tests for URL filtering by site rules and vocabulary. All URLs are synthetic."""

import pytest

from epitally.execution import create_small_dataframe
from epitally.llm.queries import SITE_RULES
from epitally.llm.url_filter import TermMatcher, Vocabulary, classify_urls
from tests.support import assert_rows_equal, get_physical_plan

URL_FILTER_CASES = [
    (
        "https://WWW.Example.COM/en/1?x#y",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://m.example.com/en/1",
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("https://casino.example.com/de/", "casino.example.com", "/de/", "com/", "allow"),
    ("https://casino.example.com?/", "casino.example.com", "", None, "block"),
    ("x://net/fr/://y", "net", "/fr/://y", "net/fr/", "block"),
    ("http://É.internet/es/", "É.internet", "/es/", None, "allow"),
    ("http://cheap-pills.example.org/", "cheap-pills.example.org", "/", None, "block"),
    ("http://example.org/pills/pills", "example.org", "/pills/pills", None, "allow"),
    ("http://example.org/free-online", "example.org", "/free-online", None, "allow"),
    ("http://a\nb/c\nd", "a\nb", "/c\nd", None, "allow"),
    ("example.com/en/casino", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_site_rules_take_precedence_with_vocabulary_as_fallback(spark):
    pages_df = create_small_dataframe(
        spark,
        [(row[0], 1, 2) for row in URL_FILTER_CASES * 2],
        "url string, host int, fields int",
    )
    classified_df = classify_urls(pages_df.coalesce(1), SITE_RULES)
    result_df = classified_df.select("url", "host", "path", "rule", "verdict", "fields")
    assert_rows_equal(result_df, [(*row, 2) for row in URL_FILTER_CASES * 2])
    plan = get_physical_plan(classified_df.where("verdict = 'allow'"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("url", "terms"),
    [
        ("http://essex.example/alphabet/winter", set()),
        ("http://example/specialist/sexé", set()),
        ("http://FreeBets24.example/", {"free", "bets"}),
        ("http://example/?q=%43asino_bonus", {"casino", "bonus"}),
        ("http://onlinecasinobonus.example/freedom", {"online", "casino", "bonus"}),
        pytest.param("a" * 200_000 + "/poker", {"poker"}, id="very long"),
    ],
)
def test_matched_terms_must_cover_whole_token(url, terms):
    assert TermMatcher(Vocabulary()).terms(url) == terms


def test_supports_multi_word_terms_and_empty_vocabulary():
    assert TermMatcher(Vocabulary(["Get Rich"], {})).terms("x/get-_rich/") == {
        "get rich"
    }
    assert TermMatcher(Vocabulary([], {})).terms("casino") == set()
