"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two classes and is predicted by
a naive Bayes classifier over character n-grams. Decoding selects the nearest codeword, which tolerates
a few bit errors. Distance is a loss that weights each bit by its training accuracy for that language
(loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, struct

from askloom.llm.arrays import lengths_to_sequence_ids
from askloom.llm.tasks import (
    SLICE_BYTES,
    materialize,
    iter_text_slices,
    sanitize_utf8,
    with_computed_columns,
)
from askloom.llm.texts import NormalizedTexts

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
# Limits codewords to 60 bits, and therefore the model to 64 MB.
MAX_LANGUAGES = 4_096

_UNSEEN_SHARE = 1e-6  # added to every n-gram's relative frequency, so no single n-gram determines a bit
_SMOOTHING_COUNT = 20  # pseudo-count of zero-weight n-grams per text, which shrinks the margins of short texts
_MIN_CODE_LENGTH = 16
_BITS_PER_DOUBLING, _CODES_TRIED = 5, 200
_LANGUAGES_PER_BATCH = 32
_FIXED_POINT_SCALE = (
    10**6
)  # fractions are summed in fixed point, so the result is independent of order


def codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, with length logarithmic in the number of languages.

    Up to five languages use an exhaustive code. Larger sets use the rows of a Hadamard matrix, restricted above
    sixteen to the best of many random column subsets. Any two rows differ in at least a quarter of their bits.
    """
    language_ids = np.arange(n_languages)[:, None]
    if 2**n_languages <= 2 * _MIN_CODE_LENGTH:
        return 2 * (np.arange(1, 2**n_languages // 2) >> language_ids & 1) - 1
    id_bits = (n_languages - 1).bit_length()
    rng = np.random.default_rng(0)
    columns = np.arange(1, 1 << id_bits)
    candidates = (
        np.sort(rng.permutation(columns)[: _BITS_PER_DOUBLING * id_bits])
        for _ in range(_CODES_TRIED)
    )
    best = max(
        candidates,
        key=lambda subset: (np.bitwise_count(subset & columns[:, None]) & 1)
        .sum(axis=1)
        .min(),
    )
    return 2 * (np.bitwise_count(best & language_ids) & 1).astype(np.int64) - 1


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and counts of each text's lower-case letter n-grams."""
    for text_slice in iter_text_slices(texts):
        for code_points in NormalizedTexts.of(
            texts[text_slice].to_pylist(), "LM"
        ).each():
            hashes = [code_points * np.uint32(0x9E3779B1)]
            for length in range(1, MAX_NGRAM_LENGTH):
                prefix_hashes = hashes[-1][:-1]
                hashes.append(
                    (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[length:])
                    * np.uint32(0x85EBCA6B)
                )
            yield np.unique(
                np.concatenate(hashes) >> 32 - BUCKET_BITS, return_counts=True
            )


@dataclass(frozen=True)
class LanguageCode:
    """A fitted ECOC model. Its size depends on the number of languages, not on the corpus."""

    languages: list[str]
    codewords: np.ndarray  # shape (n_languages, n_bits)
    evidence: (
        np.ndarray
    )  # per n-gram bucket: log-odds of +1 per bit, then familiarity (log-scaled max frequency)
    reliability: (
        np.ndarray
    )  # loss weights, shape (n_languages, n_bits); each row has mean 1
    usual_agreement: np.ndarray | None = (
        None  # per language: mean margin of its texts towards its codeword
    )
    usual_familiarity: np.ndarray | None = (
        None  # per language: mean familiarity of its n-grams
    )

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bit margins (mean n-gram log-odds), total familiarity and n-gram count."""
        rows = [
            np.append(
                counts.astype(np.float32) @ self.evidence.take(buckets, axis=0),
                counts.sum(),
            )
            for buckets, counts in _count_ngrams(texts)
        ]
        sums = np.array(rows, np.float64)
        return (
            sums[:, :-2] / (sums[:, -1:] + _SMOOTHING_COUNT),
            sums[:, -2],
            sums[:, -1],
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities as a softmax of the negated weighted logistic losses."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def _sum_by_language(
    examples: DataFrame, count_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Apply `count_fn` to the texts and sum the results into `n`, grouped by `language` and `slot`."""

    def flush_counts(
        counts_by_language: dict[str, np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(slots)),
                    "slot": slots,
                    "n": counts[slots],
                }
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_language: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts_by_language[language] = counts_by_language.get(
                    language, 0
                ) + count_fn(texts)
                if len(counts_by_language) > _LANGUAGES_PER_BATCH:
                    yield from flush_counts(
                        {language: counts_by_language.pop(language)}
                    )
        yield from flush_counts(counts_by_language)

    partial_sums = examples.mapInArrow(
        aggregate_partition, "language string, slot long, n long"
    )
    return partial_sums.groupBy("language", "slot").agg(F.sum("n").alias("n"))


def _compute_evidence(
    counts: DataFrame, totals: pa.Table, code_matrix: np.ndarray
) -> np.ndarray:
    """Compute the `evidence` matrix per bucket on executors, to avoid collecting per-language bucket counts."""
    languages = totals["language"].combine_chunks()
    ngram_totals = totals["n"].to_numpy()
    class_weights = [
        mask / mask.sum(axis=0) for mask in (code_matrix > 0, code_matrix < 0)
    ]

    def compute_weights(bucket_counts: pa.Array) -> dict[str, object]:
        labels, n = bucket_counts.flatten().flatten()
        lang_ids = pc.index_in(labels, languages).to_numpy()
        freqs = np.zeros((len(bucket_counts), len(ngram_totals)))
        freqs[
            lengths_to_sequence_ids(bucket_counts.value_lengths().to_numpy()), lang_ids
        ] = (n.to_numpy() / ngram_totals[lang_ids])
        positive, negative = (
            freqs @ class_weight + _UNSEEN_SHARE for class_weight in class_weights
        )
        weights = np.log(
            np.column_stack(
                (positive / negative, 1 + freqs.max(axis=1) / _UNSEEN_SHARE)
            )
        )
        return {"evidence": [row.tobytes() for row in weights.astype(np.float32)]}

    buckets = counts.groupBy("slot").agg(
        collect_list(struct("language", "n")).alias("uses")
    )
    slice_bytes = SLICE_BYTES // max(len(ngram_totals), 1)
    bucket_weights = with_computed_columns(
        buckets,
        lambda: compute_weights,
        "evidence binary",
        col("uses"),
        slice_bytes=slice_bytes,
    )
    slots, rows = bucket_weights.select("slot", "evidence").toArrow().columns
    evidence = np.zeros((1 << BUCKET_BITS, code_matrix.shape[1] + 1), np.float32)
    evidence[slots.to_numpy()] = np.frombuffer(
        b"".join(rows.to_pylist()), np.float32
    ).reshape(-1, evidence.shape[1])
    return evidence


def _count_ngrams_by_bucket(texts: pa.Array) -> np.ndarray:
    totals = np.zeros(1 << BUCKET_BITS, np.int64)
    for buckets, counts in _count_ngrams(texts):
        totals[buckets] += counts
    return totals


def _without_evidence(code: LanguageCode) -> LanguageCode:
    """Return a lightweight copy of the model for task closures; `evidence` is broadcast separately."""
    return replace(code, evidence=np.zeros(0))


def _tally_votes(
    code: LanguageCode, evidence: Broadcast, texts: pa.Array
) -> np.ndarray:
    """Return totals in this order: +1 votes per bit, margins per bit, familiarity, n-gram count, text count."""
    margins, familiarity, n_ngrams = replace(code, evidence=evidence.value).measure(
        texts
    )
    text_stats = (
        margins > 0,
        margins * _FIXED_POINT_SCALE,
        familiarity,
        n_ngrams,
        np.ones(len(texts)),
    )
    return np.column_stack(text_stats).round().astype(np.int64).sum(axis=0)


def fit_language_code(
    docs: DataFrame, language_col: str = "lang", text_col: str = "text"
) -> LanguageCode:
    """Fit a model on all labelled rows whose text contains a letter, in two scans and without sampling.

    The first scan counts n-grams by language; the second measures each bit's accuracy per language.
    Only aggregates are shuffled and collected. Languages are weighted equally regardless of row count,
    and duplicate rows are all counted. If no rows are valid, the model has no languages. Raises
    `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    examples = docs.select(
        sanitize_utf8(language_col).alias("language"),
        sanitize_utf8(text_col).alias("text"),
    )
    examples = examples.filter(
        col("language").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts = materialize(_sum_by_language(examples, _count_ngrams_by_bucket))
    # Good-Turing estimate: the singleton rate approximates the rate of unseen n-grams in new text (Good, 1953).
    coverage = (1 - count_if(col("n") == 1) / F.sum("n")).alias("seen")
    totals = (
        counts.groupBy("language")
        .agg(F.sum("n").alias("n"), coverage)
        .orderBy("language")
    )
    if len(totals := totals.limit(MAX_LANGUAGES + 1).toArrow()) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_col} names more than {MAX_LANGUAGES} languages."
        )
    code_matrix = codewords(len(totals))
    code = LanguageCode(
        totals["language"].to_pylist(),
        code_matrix,
        _compute_evidence(counts, totals, code_matrix),
        np.ones(code_matrix.shape),
    )

    evidence_broadcast = docs.sparkSession.sparkContext.broadcast(code.evidence)
    sums = _sum_by_language(
        examples, partial(_tally_votes, _without_evidence(code), evidence_broadcast)
    ).toArrow()
    evidence_broadcast.unpersist()
    stats = np.zeros((len(code_matrix), 2 * code_matrix.shape[1] + 3))
    stats[
        pc.index_in(sums["language"], totals["language"]).to_numpy(),
        sums["slot"].to_numpy(),
    ] = sums["n"].to_numpy()
    (n_positive, margins), (familiarity, n_ngrams, n_texts) = np.hsplit(
        stats[:, :-3], 2
    ), np.hsplit(stats[:, -3:], 3)
    accuracy = (np.where(code_matrix > 0, n_positive, n_texts - n_positive) + 1) / (
        n_texts + 2
    )
    return replace(
        code,
        reliability=accuracy
        * code_matrix.shape[1]
        / accuracy.sum(axis=1, keepdims=True),
        usual_agreement=(code_matrix * margins / _FIXED_POINT_SCALE / n_texts).sum(
            axis=1
        ),
        usual_familiarity=(familiarity / n_ngrams).ravel() * totals["seen"].to_numpy(),
    )


def identify_language(
    docs: DataFrame,
    code: LanguageCode,
    text_col: str = "text",
    min_lead: float = 0.02,
    min_agreement: float = 0.4,
    max_surprisal: float = 1.0,
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, the `runner_up`, and the `foreign` and `ambiguous` flags.

    A text is `foreign` (out of distribution) if its agreement with the best codeword is at most `min_agreement`
    times that language's training mean, and its mean n-gram surprisal exceeds the language's baseline by more
    than `max_surprisal` nats. It is `ambiguous` if it is foreign, or its score exceeds the runner-up's by less
    than `min_lead`. Ties are broken by language name, in ascending order.

    Null texts, texts without letters, and all texts if the model has no languages, are 'und' and ambiguous,
    with score 0. Texts are not truncated, duplicate rows are preserved, existing columns with the same names
    are overwritten, and empty input returns no rows. No shuffle is required.
    """
    evidence_broadcast, code = docs.sparkSession.sparkContext.broadcast(
        code.evidence
    ), _without_evidence(code)
    labels = np.array([*code.languages, None, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> dict[str, object]:
        probs = np.zeros((len(texts), len(labels)))
        is_foreign = np.ones(len(texts), bool)
        if code.languages:
            margins, familiarity, n_ngrams = replace(
                code, evidence=evidence_broadcast.value
            ).measure(texts)
            probs[:, :-2] = code.decode(margins).round(6)
            predicted = probs.argmax(axis=1)
            surprisal = (n_ngrams * code.usual_familiarity[predicted] - familiarity) / (
                n_ngrams + _SMOOTHING_COUNT
            )
            agreement = (margins * code.codewords[predicted]).sum(axis=1)
            is_foreign = (
                agreement <= min_agreement * code.usual_agreement[predicted]
            ) & (surprisal > max_surprisal)
        probs *= np.array(
            [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        )[:, None]
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best_score, second_score = np.take_along_axis(probs, top_indices, axis=1).T
        return {
            "lang_pred": labels[np.where(best_score > 0, top_indices[:, 0], -1)],
            "score": best_score.copy(),
            "runner_up": labels[np.where(best_score > 0, top_indices[:, 1], -2)],
            "foreign": is_foreign & (best_score > 0),
            "ambiguous": is_foreign
            | (best_score == 0)
            | (best_score - second_score < min_lead),
        }

    schema = "lang_pred string, score double, runner_up string, foreign boolean, ambiguous boolean"
    return with_computed_columns(
        docs, lambda: predict_batch, schema, sanitize_utf8(text_col)
    )
