"""Detect PII using exact patterns plus a semi-Markov conditional random field (CRF).

The model examines the context around every digit, ``@`` and trigger keyword. It scores each
candidate segment as a whole, using its shape, checksums and neighbouring tokens, and predicts
boundaries and kinds jointly. This catches PII that the patterns miss: obfuscated addresses,
national phone formats, IPv6, credentials, social security numbers and names following a title.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.pii_examples import generate_synthetic_examples
from epitally.llm.pii_patterns import BASE_KINDS, Span, base_spans, is_card
from epitally.llm.runtime import with_arrow_columns
from epitally.llm.semi_crf import Candidate, Example, Segment, SemiCrf

KINDS = (*BASE_KINDS, "ssn", "name", "secret")
MAX_ENTITY_TOKENS = 16
N_SYNTHETIC_EXAMPLES = 2_000
MAX_LABELLED_TEXTS = 2_000

# Trigger keywords signal nearby PII; context keywords help classify its kind.
_TRIGGER_KEYWORDS = (
    "password token secret bearer key dot mr mrs ms dr prof name".split()
)
_CONTEXT_KEYWORDS = {
    *_TRIGGER_KEYWORDS,
    *"at is com org net phone tel call ssn card ghp sk version".split(),
}

_TRIGGER = (
    rf"[0-9@]|[(\[]at[)\]]|AKIA|AIza|(?:\b|_)(?i:{'|'.join(_TRIGGER_KEYWORDS)})\b"
)
_TRIGGERED_WORD = re.compile(rf"(?:{_TRIGGER})\S*", re.ASCII)
_WORDS_BEFORE = regex.compile(r"(?r)(?:\S++\s++){0,4}\S*+")
_WORDS_AFTER = re.compile(r"(?:\s+\S+){0,4}")
_TOKEN = re.compile(r"[^\W_]+|\S")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def _token_shape(token: str) -> str:
    if not token.isalnum():
        return token
    if token.lower() in _CONTEXT_KEYWORDS:
        return f"<{token.lower()}>"
    if token.isdigit():
        return f"d{min(len(token), 20)}"
    if token.isalpha() and (token.islower() or token.istitle() or token.isupper()):
        return "a" if token.islower() else "Aa" if token.istitle() else "A"
    return "m" if len(token) < 10 else "M"


def _candidate_regions(text: str) -> Iterator[list[re.Match]]:
    """Yield the tokens of each region that may contain PII."""
    start = end = 0
    for trigger in _TRIGGERED_WORD.finditer(text):
        context_start = _WORDS_BEFORE.match(
            text, min(end, trigger.start()), trigger.start()
        ).start()
        if context_start > end:
            if end:
                yield list(_TOKEN.finditer(text, start, end))
            start = context_start
        end = _WORDS_AFTER.match(text, trigger.end()).end()
    if end:
        yield list(_TOKEN.finditer(text, start, end))


def _candidate_segments(
    text: str, tokens: Sequence[re.Match], base_kinds: dict[tuple[int, int], str]
) -> Iterator[Candidate]:
    """Yield a candidate for each token and each single-line segment with valid entity boundaries."""
    # Pad both lists so that the first and last tokens also have neighbours.
    shapes = [*(_token_shape(token[0]) for token in tokens), "", ""]
    spaces = (text[left.end() : right.start()] for left, right in pairwise(tokens))
    gaps = [
        " ",
        *("\n" if "\n" in space else " " * bool(space) for space in spaces),
        " ",
        " ",
    ]
    prev_word_shape = ""
    for start, first in enumerate(tokens):
        left_context = shapes[start - 1] + gaps[start]
        is_valid_start = first[0].isalnum() or first[0] in "+("
        starts_mid_word = not gaps[start - 1] + gaps[start]
        prefix = first[0][:4] if len(first[0]) >= 20 and first[0][:2].isupper() else ""
        pattern = ""
        coarse_pattern = ""
        keywords = ""
        n_digits = 0
        for end in range(start + 1, min(start + MAX_ENTITY_TOKENS, len(tokens)) + 1):
            last = tokens[end - 1]
            shape = shapes[end - 1]
            gap = gaps[end - 1] if pattern else ""
            if pattern and (gap == "\n" or not is_valid_start):
                break
            pattern += gap + shape
            coarse_pattern += gap + ("w" if shape.isalnum() else shape)
            keywords += (
                shape if shape[1:-1] in _CONTEXT_KEYWORDS or shape == "@" else ""
            )
            n_digits += len(last[0]) * last[0].isdigit()
            if end - start > 1 and not last[0].isalnum():
                continue
            passes_luhn = 14 <= n_digits <= 19 and is_card(
                text[first.start() : last.end()]
            )
            ends_mid_word = not gaps[end] + gaps[end + 1] and shapes[end + 1].isalnum()
            features = (
                f"pattern {pattern}",
                f"skeleton {coarse_pattern}",
                f"holds {keywords}",
                f"digits {min(n_digits, 20)} {passes_luhn}",
                f"certain {base_kinds.get((first.start(), last.end()))}",
                f"prefix {prefix} {end - start == 1}",
                f"follows {prev_word_shape} {coarse_pattern}",
                f"lead {prev_word_shape} {left_context}",
                f"opens {left_context}|{shapes[start]}",
                f"closes {shape}|{gaps[end]}{shapes[end]}",
                f"edges {shapes[start][0]} {shape[0]}",
                f"midway {starts_mid_word} {ends_mid_word}",
            )
            yield Candidate(start, end, features)
        if first[0].isalnum():
            prev_word_shape = shapes[start]


def _kinds_by_offsets(spans: Iterable[Span]) -> dict[tuple[int, int], str]:
    return {(span.start, span.end): span.kind for span in spans}


def _build_training_examples(text: str, spans: Iterable[Span]) -> Iterator[Example]:
    base_kinds = _kinds_by_offsets(base_spans(text))
    gold_kinds = _kinds_by_offsets(spans)
    for tokens in _candidate_regions(text):
        candidates = list(_candidate_segments(text, tokens, base_kinds))
        entities, prev_end = [], 0
        for start, end, _ in candidates:
            kind = gold_kinds.get((tokens[start].start(), tokens[end - 1].end()))
            if kind in KINDS and start >= prev_end:
                entities.append(Segment(start, end, KINDS.index(kind) + 1))
                prev_end = end
        yield Example(len(tokens), candidates, entities)


def fit_pii_model(
    labelled_docs: DataFrame | None = None,
    max_labelled_texts: int = MAX_LABELLED_TEXTS,
    n_synthetic: int = N_SYNTHETIC_EXAMPLES,
) -> SemiCrf:
    """Train on synthetic sentences and up to ``max_labelled_texts`` rows of ``labelled_docs``.

    Each labelled row has a ``text`` and all its ``spans``, in the format :func:`find_pii` returns.
    Spans whose kind is not in :data:`KINDS`, or that do not align with tokens, are ignored.
    """
    labelled_rows = []
    if labelled_docs is not None:
        ordered = (
            labelled_docs.select("text", "spans").dropna().orderBy(F.xxhash64("text"))
        )
        labelled_rows = ordered.limit(max_labelled_texts).collect()
    texts = chain(generate_synthetic_examples(n_synthetic), labelled_rows)
    examples = [
        example
        for text, spans in texts
        for example in _build_training_examples(text, spans)
    ]
    return SemiCrf.fit(examples, len(KINDS) + 1, MAX_ENTITY_TOKENS)


@cache
def default_model() -> SemiCrf:
    return fit_pii_model()


def _detect_spans(text: str, pattern_spans: list[Span], model: SemiCrf) -> list[Span]:
    base_kinds = _kinds_by_offsets(pattern_spans)
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    model_spans = (
        Span(KINDS[label - 1], tokens[start].start(), tokens[end - 1].end())
        for tokens in _candidate_regions(text)
        for start, end, label in model.entities(
            len(tokens), _candidate_segments(text, tokens, base_kinds)
        )
    )
    new_spans = [
        span for span in model_spans if not any(covered[span.start : span.end])
    ]
    return sorted([*pattern_spans, *new_spans], key=lambda span: span.start)


def find_pii(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Add ``base_spans`` (pattern matches) and ``spans`` (those plus non-overlapping model spans).

    Both are arrays of ``kind, start, end`` with code point offsets, sorted by start and then in
    :data:`KINDS` order. A null or empty text has no spans. Duplicate rows get the same result.
    Does not shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model or default_model())

    def detect_batch(column: pa.Array) -> tuple[list, list]:
        has_trigger = pc.match_substring_regex(column, _TRIGGER).to_pylist()
        texts = [
            column[row].as_py() if matched else ""
            for row, matched in enumerate(has_trigger)
        ]
        pattern_spans = [base_spans(text) if text else [] for text in texts]
        return pattern_spans, [
            _detect_spans(text, spans, broadcast_model.value)
            for text, spans in zip(texts, pattern_spans)
        ]

    return with_arrow_columns(
        docs, detect_batch, f"base_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += (text[cursor : span["start"]], f"<{span['kind']}>")
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` from :func:`find_pii` in ``text`` with ``<kind>``, merging overlaps."""

    def mask_batch(texts: pa.Array, spans: pa.Array) -> list[list]:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return [
            [
                _mask_spans(text, row_spans) if row_spans else text
                for text, row_spans in pairs
            ]
        ]

    return with_arrow_columns(docs, mask_batch, "text string", ["text", "spans"])
