"""Synthetic corpora and pure Python reference implementations of shared operator logic."""

import random
import re
import string

from epitally.execution import create_small_dataframe

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Each synthetic language is defined by a set of syllables.
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at ou".split(),
    "bb": "sch ein ung ber keit ü ä zu pf ge tz ie".split(),
    "cc": "eau aux è é ment oi ç elle tre vi ê que".split(),
    "dd": "ка но ли ст ра во ще мы ти жу ой да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "\x00",
    "𠮷野家 Zoë İΣ\u0301",
    "a\r\nb\u2028c",
    "x" * 70_000,
]


def prose(seed, n_words, language="aa"):
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark, rows):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` tuples."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, pairs, "doc_id long, text string").coalesce(2)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def ascii_lower(text):
    return text.translate(_ASCII_LOWER)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def reference_pii_spans(text):
    def get_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(match):
        weighted = (digit << i % 2 for i, digit in enumerate(get_digits(match)[::-1]))
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    pii_rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(get_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(get_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
