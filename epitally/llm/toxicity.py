"""Score documents for toxicity, after deobfuscating spellings meant to evade filters.

The deobfuscated text is scored by a noisy-OR over its words and word stems: each term has its own
probability of making a document toxic. That probability is zero for most terms, so length alone
does not raise the score and a single insult is not diluted by a long text.

Insults tend to co-occur, so the fit can attribute their combined effect to just a few of them. To
compensate, a term whose examples are nearly all toxic also sets a minimum score for any text that
contains it. Near-duplicate examples count once towards this floor; otherwise their harmless words
would qualify too.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.llm import runtime
from epitally.llm.deobfuscation import Deobfuscator, fit_character_model
from epitally.llm.shingles import compute_minhashes, compute_shingles
from epitally.llm.text import (
    WORD_BYTES,
    Texts,
    splitmix64,
    bounds_to_group_ids,
    run_start_mask,
)
from epitally.llm.training import balanced_sample

MAX_EXAMPLES = 10_000
MAX_TERMS = 20_000
THRESHOLD = 0.5

_STEM_BYTES = (4, 6)
# Minimum toxic-to-clean document frequency ratio and minimum G statistic for a candidate term.
_MIN_LIFT, _MIN_EVIDENCE = 4.0, 7.0
# A term must account for more toxic examples than this, or its probability shrinks to zero.
_SPARSITY = 0.5
# A term sets a score floor if at least this fraction of its examples is toxic. The floor is this
# many standard errors below the observed fraction.
_MIN_PURITY, _STANDARD_ERRORS = 0.95, 3.0
_SHINGLE_WORDS, _SKETCH_HASHES = 5, 4
_EM_ITERATIONS = 100
_PREFILTER_BITS = 22


def _extract_terms(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, word hashes and term hashes for whole words, then for each stem length."""
    texts = texts.translate(WORD_BYTES)
    starts, ends = texts.words()
    rows = bounds_to_group_ids(np.searchsorted(starts, texts.bounds))
    words = texts.hashes(starts, ends).view(np.int64)
    yield rows, words, words
    for stem_length in _STEM_BYTES:
        eligible = np.flatnonzero(ends - starts >= stem_length)
        stems = texts.hashes(starts[eligible], starts[eligible] + stem_length)
        yield rows[eligible], words[eligible], splitmix64(stems).view(np.int64)


def _term_occurrences(
    term_batches: Iterable[Sequence[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and terms, with each word once per text and each stem once per word."""
    rows, words, terms = map(np.concatenate, zip(*term_batches))
    order = np.lexsort((words, terms, rows))
    order = order[
        run_start_mask(rows[order])
        | run_start_mask(terms[order])
        | run_start_mask(words[order])
    ]
    return rows[order], terms[order]


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity model with per-term score floors.

    ``chances`` (probabilities) and ``floors`` are aligned with the sorted ``terms``. Texts with no
    known term score ``leak``.
    """

    restorer: Deobfuscator
    terms: np.ndarray
    chances: np.ndarray
    floors: np.ndarray
    leak: float

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.terms >> 64 - _PREFILTER_BITS] = True
        return prefilter

    def score(self, column: pa.Array) -> np.ndarray:
        candidates = []
        for rows, words, terms in _extract_terms(self.restorer.restore(column)):
            hits = np.flatnonzero(self._sieve[terms >> 64 - _PREFILTER_BITS])
            candidates.append((rows[hits], words[hits], terms[hits]))
        rows, terms = _term_occurrences(candidates)
        term_indices = np.minimum(
            np.searchsorted(self.terms, terms), len(self.terms) - 1
        )
        is_known = self.terms[term_indices] == terms
        rows = rows[is_known]
        term_indices = term_indices[is_known]
        scores = _noisy_or(rows, self.chances[term_indices], self.leak, len(column))
        np.maximum.at(scores, rows, self.floors[term_indices])
        return scores


def _noisy_or(
    rows: np.ndarray, probs: np.ndarray, leak: float, n_rows: int
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(np.bincount(rows, np.log1p(-probs), n_rows))


def _fit_noisy_or(
    rows: np.ndarray,
    terms: np.ndarray,
    term_counts: np.ndarray,
    n_toxic: int,
    n_total: float,
) -> tuple[np.ndarray, float]:
    """Fit the per-term and leak probabilities by expectation-maximisation.

    ``term_counts`` is how often each term occurs across the examples of both labels.
    """
    probs = np.bincount(terms, minlength=len(term_counts)) / (term_counts + 10)
    leak = n_toxic / (n_total + 1)
    for _ in range(_EM_ITERATIONS):
        inverse_likelihood = 1 / np.maximum(
            _noisy_or(rows, probs[terms], leak, n_toxic), 1e-12
        )
        expected_counts = probs * np.bincount(
            terms, inverse_likelihood[rows], len(term_counts)
        )
        probs = np.maximum(expected_counts - _SPARSITY, 0) / (term_counts + 1)
        leak = (leak * inverse_likelihood.sum() + 0.1) / (n_total + 1)
    return probs, float(leak)


def _estimate_near_duplicate_counts(sketches: np.ndarray) -> np.ndarray:
    """Estimate each text's near-duplicate count, including itself, from rows of MinHashes."""
    hash_groups = (
        np.unique(hashes, return_inverse=True, return_counts=True)
        for hashes in sketches.T
    )
    return np.max([counts[inverse] for _, inverse, counts in hash_groups], axis=0)


def _wilson_lower_bounds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Return the Wilson lower bound on each term's toxic fraction, or 0 below ``_MIN_PURITY``."""
    total, z = toxic + clean, _STANDARD_ERRORS
    lower = (toxic + z**2 / 2 - z * np.sqrt(toxic * clean / total + z**2 / 4)) / (
        total + z**2
    )
    return np.where(toxic >= _MIN_PURITY * total, lower, 0)


def _candidate_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> DataFrame:
    """Select the top terms by G statistic, with their document and occurrence counts per label."""
    occurrences = examples.select(
        "label", "terms", F.posexplode("terms").alias("place", "term")
    )
    is_toxic = F.col("label")
    is_first = ~F.col("term").eqNullSafe(F.get("terms", F.col("place") - 1))
    counts = occurrences.groupBy("term").agg(
        *alias_columns(
            toxic=F.count_if(is_toxic & is_first),
            clean=F.count_if(~is_toxic & is_first),
            in_toxic=F.count_if(is_toxic),
            in_clean=F.count_if(~is_toxic),
        )
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / max(n_toxic + n_clean, 1)
    rates = toxic / max(n_toxic, 1), clean / max(n_clean, 1)
    g_statistic = 2 * sum(
        F.coalesce(count * F.log(rate / pooled_rate), F.lit(0.0))
        for count, rate in zip((toxic, clean), rates)
    )
    candidates = counts.where(
        (rates[0] >= _MIN_LIFT * rates[1]) & (g_statistic >= _MIN_EVIDENCE)
    )
    return candidates.orderBy(g_statistic.desc(), "term").limit(max_terms)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a character model on all ``docs``, then train on up to ``max_examples`` labelled ones.

    ``labels`` has a ``doc_id`` and ``toxic``, 0 or 1; null labels are ignored. The sample is
    balanced and then reweighted to the true class proportions. The model keeps at most
    ``max_terms`` terms. With no examples, every text scores 0.1.
    """
    deobfuscator = Deobfuscator(fit_character_model(docs))
    broadcast_deobfuscator = docs.sparkSession.sparkContext.broadcast(deobfuscator)

    def extract_features(column: pa.Array) -> list:
        rows, terms = _term_occurrences(
            _extract_terms(broadcast_deobfuscator.value.restore(column))
        )
        offsets = np.searchsorted(rows, np.arange(len(column) + 1))
        sketches = compute_minhashes(
            compute_shingles(column, _SHINGLE_WORDS), _SKETCH_HASHES
        )
        return [pa.ListArray.from_arrays(offsets, terms), sketches.tolist()]

    labelled = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    sample = balanced_sample(docs, labelled, max_examples)
    features = runtime.with_arrow_columns(
        sample, extract_features, "terms array<long>, sketch array<long>"
    )
    examples = runtime.materialize_to_scratch(
        features.drop("text"), "toxicity-examples"
    )

    class_stats = {True: (0, 0), False: (0, 0)}
    for label, population, n_sampled in (
        examples.groupBy("label", "population").count().collect()
    ):
        class_stats[label] = (n_sampled, population / n_sampled)
    (n_toxic, toxic_weight), (n_clean, clean_weight) = (
        class_stats[True],
        class_stats[False],
    )
    clean_weight /= toxic_weight or 1

    candidates = _candidate_terms(examples, n_toxic, n_clean, max_terms)
    candidates = runtime.materialize_to_scratch(candidates, "toxic-terms")
    toxic_doc_terms = examples.where("label").select(
        "doc_id", F.explode("terms").alias("term")
    )
    matches = toxic_doc_terms.join(
        F.broadcast(candidates), "term", "left_semi"
    ).toArrow()
    matches = matches.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    counts = candidates.toArrow().sort_by("term")
    terms, toxic, clean, in_toxic, in_clean = map(np.array, counts.columns)
    toxic_sketches = (
        examples.where("label").select("doc_id", "sketch").toArrow().sort_by("doc_id")
    )
    rows = np.searchsorted(
        toxic_sketches["doc_id"].to_numpy(), matches["doc_id"].to_numpy()
    )
    term_indices = np.searchsorted(terms, matches["term"].to_numpy())
    term_counts = in_toxic + clean_weight * in_clean
    n_total = n_toxic + clean_weight * n_clean
    probs, leak = _fit_noisy_or(rows, term_indices, term_counts, n_toxic, n_total)

    n_duplicates = _estimate_near_duplicate_counts(
        np.reshape(toxic_sketches["sketch"].to_pylist(), (-1, _SKETCH_HASHES))
    )
    weights = (run_start_mask(rows) | run_start_mask(term_indices)) / n_duplicates[rows]
    floors = _wilson_lower_bounds(
        np.bincount(term_indices, weights, len(terms)), clean_weight * clean
    )
    is_active = (probs > 0) | (floors > leak)
    return ToxicityModel(
        deobfuscator, terms[is_active], probs[is_active], floors[is_active], leak
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the text; a null or empty text scores the model's ``leak``. Duplicate
    rows are kept and get the same score. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = runtime.with_arrow_columns(
        docs, lambda texts: [broadcast_model.value.score(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
