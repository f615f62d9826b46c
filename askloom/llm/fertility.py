"""Quality filters based on tokenizer fertility: how efficiently public vocabularies encode a text.

The vocabularies were trained on ordinary prose. Symbol-heavy and all-caps texts need many tokens per
character, mojibake triggers byte fallback, and spam has low token diversity. Typical values vary
by language, so each language or script has its own bands of acceptable values.

    metrics = saved(measure_fertility(docs).drop("text"))
    results = apply_bands(metrics, fit_bands(metrics))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    mode,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from askloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    runs,
)
from askloom.llm.tasks import sanitize_utf8, with_computed_columns
from askloom.llm.texts import (
    TokenizedTexts,
    encode_utf8,
    to_code_points,
    map_code_points,
)
from askloom.llm.vocabularies import (
    MULTILINGUAL_BYTE_RANKS,
    SENTENCEPIECE_MODEL,
    make_byte_encoder,
    load_byte_ranks,
    load_sentencepiece_processor,
    read_vocabulary,
)
from askloom.operators.scaling import lookup_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The entropy of prose plateaus at about this many tokens, so longer texts use the same normalization factor.
ENTROPY_HORIZON = 256
# Below this word count, characters per token shows noticeable sampling noise.
STABLE_WORD_COUNT = 250
# Minimum IQR as a fraction of the median, so that heavy duplication cannot collapse a band.
_MIN_SPREAD = {"chars_per_token": 0.025, "entropy_ratio": 0.055}

NAMED_SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Hiragana",
    "Katakana",
    "Han",
)
SCRIPTS = ("None", "Other", *NAMED_SCRIPTS)
_LETTER_PATTERN = regex.compile(
    r"(?=\p{L})(?:"
    + "|".join(rf"(?P<{s}>\p{{{s}}})" for s in NAMED_SCRIPTS)
    + "|(?P<Other>.))"
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "script string, chars_per_token double, byte_share double, token_entropy double, entropy_ratio double"
)
# Each distinct word in a slice is encoded once, so larger slices reduce encoding work.
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class _Vocabulary:
    encode_words: Callable[[list[str]], list[list[int]]]
    is_fallback: (
        np.ndarray
    )  # Indexed by token ID: True if the token is raw bytes rather than whole characters

    @classmethod
    def load(cls, path: str, content: bytes) -> _Vocabulary:
        if path.endswith(".model"):
            processor = load_sentencepiece_processor(content)
            return cls(
                partial(processor.encode, num_threads=1),
                np.array(processor.is_byte(list(range(len(processor))))),
            )
        ranks = load_byte_ranks(content)
        encode = make_byte_encoder(ranks)
        is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        is_fallback[list(ranks.values())] = [
            token.decode(errors="ignore").encode() != token for token in ranks
        ]
        return cls(lambda words: [encode(" " + word) for word in words], is_fallback)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Prefix doubling gives collision-free n-gram IDs."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    text_ids = lengths_to_sequence_ids(words.counts)
    starts = np.arange(len(word_ids))
    ngram_ids = encode_pairs(text_ids, word_ids)
    width = 1
    while True:
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == REPEAT_WINDOW:
            break
        id_by_position = np.full(len(word_ids) + width, -1)
        id_by_position[starts] = ngram_ids
        next_ids = id_by_position[starts + width]
        can_extend = (next_ids >= 0) & (
            starts + 2 * width <= words.first[text_ids[starts] + 1]
        )
        starts = starts[can_extend]
        ngram_ids = encode_pairs(ngram_ids[can_extend], next_ids[can_extend])
        width = 2 * width
    newly_covered = np.minimum(np.diff(starts, append=len(word_ids)), REPEAT_WINDOW)
    return np.bincount(text_ids[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )


def _compute_token_stats(
    vocabulary: _Vocabulary,
    unique_words: list[str],
    word_ids: np.ndarray,
    words: TokenizedTexts,
) -> np.ndarray:
    """Return a (3, n_texts) array of token counts, byte-fallback token counts and token entropy in bits."""
    encoded = vocabulary.encode_words(unique_words)
    n_texts = len(words.counts)
    vocab_size = len(vocabulary.is_fallback)
    lengths = np.fromiter(map(len, encoded), np.int64)
    tokens = np.fromiter(chain.from_iterable(encoded), np.int64)[
        concat_ranges(lengths_to_offsets(lengths)[word_ids], lengths[word_ids])
    ]
    token_counts = np.diff(lengths_to_offsets(lengths[word_ids])[words.first])
    keys = np.sort(lengths_to_sequence_ids(token_counts) * vocab_size + tokens)
    run_starts, frequencies = runs(keys)
    text_ids, token_ids = np.divmod(keys[run_starts], vocab_size)
    probs = frequencies / token_counts[text_ids]
    fallback_counts = np.bincount(
        text_ids, frequencies * vocabulary.is_fallback[token_ids], n_texts
    )
    return np.array(
        [
            token_counts,
            fallback_counts,
            np.bincount(text_ids, -probs * np.log2(probs), n_texts),
        ]
    )


def _get_script_index(character: str) -> int:
    return (
        SCRIPTS.index(match.lastgroup)
        if (match := _LETTER_PATTERN.match(character))
        else 0
    )


def _detect_dominant_scripts(
    unique_words: list[str],
    lengths: np.ndarray,
    word_ids: np.ndarray,
    words: TokenizedTexts,
) -> np.ndarray:
    """Return the script whose words account for the most characters in each text."""
    char_scripts = map_code_points(
        to_code_points("".join(unique_words)), _get_script_index
    )
    word_scripts = np.maximum.reduceat(
        char_scripts, lengths_to_offsets(lengths)[:-1]
    ).astype(np.int64)[word_ids]
    bin_ids = lengths_to_sequence_ids(words.counts) * len(SCRIPTS) + word_scripts
    char_counts = np.bincount(
        bin_ids,
        lengths[word_ids] * (word_scripts > 0),
        len(words.counts) * len(SCRIPTS),
    )
    return np.array(SCRIPTS)[char_counts.reshape(-1, len(SCRIPTS)).argmax(axis=1)]


def _compute_metrics(
    vocabularies: Sequence[_Vocabulary], texts: pa.Array
) -> dict[str, object]:
    words = TokenizedTexts.of(texts)
    utf8_texts = encode_utf8(texts)
    word_ids, unique_word_bytes = words.numbered()
    unique_words = [word.decode() for word in unique_word_bytes]
    lengths = np.fromiter(map(len, unique_words), np.int64)
    char_counts = np.diff(lengths_to_offsets(lengths[word_ids])[words.first])
    repeat_counts = _count_repeated_words(words, word_ids)
    token_stats = [
        _compute_token_stats(vocabulary, unique_words, word_ids, words)
        for vocabulary in vocabularies
    ]
    token_counts, fallback_counts, entropy = np.mean(token_stats, axis=0)
    is_empty = token_counts == 0
    token_counts[is_empty] = 1
    return {
        "n_words": words.counts,
        "word_chars": char_counts,
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in utf8_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in utf8_texts],
        "n_repeat_words": repeat_counts,
        "base_failed": (words.counts < MIN_WORDS)
        | (100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts),
        "script": _detect_dominant_scripts(unique_words, lengths, word_ids, words),
        "chars_per_token": pa.array(char_counts / token_counts, mask=is_empty),
        "byte_share": pa.array(fallback_counts / token_counts, mask=is_empty),
        "token_entropy": pa.array(entropy, mask=is_empty),
        "entropy_ratio": pa.array(
            entropy / np.log2(np.clip(token_counts, 2, ENTROPY_HORIZON)), mask=is_empty
        ),
    }


def measure_fertility(
    docs: DataFrame,
    text: str = "text",
    vocabularies: Sequence[str] = (SENTENCEPIECE_MODEL, MULTILINGUAL_BYTE_RANKS),
) -> DataFrame:
    """Add word counts and tokenizer metrics to every row, replacing existing columns with the same names.

    - `n_words`, `word_chars`, `n_symbols`; `n_dup_lines`: non-blank lines that duplicate an earlier
      line; `n_repeat_words`: words covered by 8-grams that occur at least twice in the text.
    - `base_failed`: fewer than 20 words, or more than 30% repeated words.
    - `script`: the dominant script, with ties broken by order in `SCRIPTS`; 'None' if there are no letters.
    - `chars_per_token`, `byte_share`, `token_entropy` (bits) and `entropy_ratio` (relative to the maximum
      for a text of this length): computed over all words, with token statistics averaged across
      `vocabularies` (SentencePiece `.model` or `.tiktoken` files).

    Null or blank texts get zero counts and null metrics. Duplicate rows are measured separately.
    """
    files = {path: read_vocabulary(path) for path in vocabularies}

    def make_batch_fn():
        return partial(
            _compute_metrics,
            [_Vocabulary.load(path, content) for path, content in files.items()],
        )

    return with_computed_columns(
        docs,
        make_batch_fn,
        _METRICS_SCHEMA,
        sanitize_utf8(text),
        slice_bytes=_SLICE_BYTES,
    )


def _band_names(language: str | None) -> list[Column]:
    """Return expressions for a row's language band name (null if it has no language) and script band name."""
    language_col = col(language) if language else lit(None)
    return [
        concat(lit("lang:"), language_col.cast("string")),
        concat(lit("script:"), "script"),
    ]


def fit_bands(
    metrics: DataFrame,
    language: str | None = "lang",
    fertility_spreads: float = 3.5,
    entropy_spreads: float = 2.0,
    extra_byte_share: float = 0.2,
    script_rows: int = 20,
) -> DataFrame:
    """Estimate typical metric values and outlier thresholds for each language and script.

    Returns one row per `band`, such as 'lang:de' or 'script:Latin'. Thresholds are offset from the medians by
    multiples of the interquartile range ("spreads"), making them robust to outliers. Quartiles use all rows that
    pass the base rules, rounded to three decimals to keep the histogram small even for the largest language.

    Each language band is smoothed toward that of its dominant script, with a prior weight of `script_rows` rows,
    so a language with very few rows is not compared only with itself. Empty input produces no bands.
    """

    def quantile(metric: str, probability: float) -> Column:
        return percentile(F.round(metric, 3), [0.25, 0.5, 0.75])[
            int(4 * probability) - 1
        ]

    def clamped_iqr(metric: str) -> Column:
        return greatest(
            quantile(metric, 0.75) - quantile(metric, 0.25),
            _MIN_SPREAD[metric] * quantile(metric, 0.5),
        )

    band_rows = metrics.filter("NOT base_failed").withColumn(
        "band", explode(array(*_band_names(language)))
    )
    bands = (
        band_rows.dropna(subset="band")
        .groupBy("band")
        .agg(
            mode(_band_names(language)[1], deterministic=True).alias("script_band"),
            (count("*") / (count("*") + script_rows)).alias("weight"),
            quantile("chars_per_token", 0.5).alias("usual_chars_per_token"),
            (fertility_spreads * clamped_iqr("chars_per_token")).alias(
                "chars_per_token_leeway"
            ),
            (quantile("byte_share", 0.5) + extra_byte_share).alias("max_byte_share"),
            (
                quantile("entropy_ratio", 0.5)
                - entropy_spreads * clamped_iqr("entropy_ratio")
            ).alias("min_entropy_ratio"),
        )
    )
    threshold_cols = bands.columns[3:]
    weight = col("weight")
    script_bands = bands.select(
        col("band").alias("script_band"), struct(*threshold_cols).alias("of_script")
    )
    smoothed_cols = (
        (weight * col(name) + (1 - weight) * col("of_script")[name]).alias(name)
        for name in threshold_cols
    )
    return bands.join(script_bands, "script_band").select("band", *smoothed_cols)


def apply_bands(
    metrics: DataFrame, bands: DataFrame, language: str | None = "lang"
) -> DataFrame:
    """Add each row's `band`, its first failing rule (`rejected_by`), and a `kept` flag.

    Each row is checked against its language band, or its script band if the language is null. Below
    `STABLE_WORD_COUNT` words, the tolerance scales like the standard error of the mean. Values equal to a
    threshold pass. If `bands` has no matching row, only the base rules and the no-letters check apply.
    Input columns that share a name with columns of `bands` are dropped.
    """
    threshold_cols = [name for name in bands.columns if name != "band"]
    with_band = metrics.withColumn("band", coalesce(*_band_names(language))).drop(
        *threshold_cols
    )
    deviation = col("chars_per_token") - col("usual_chars_per_token")
    variance_scale = greatest(try_divide(lit(STABLE_WORD_COUNT), "n_words"), lit(1))
    tolerance = col("chars_per_token_leeway") * sqrt(variance_scale)
    rejected_by = (
        when(col("base_failed"), "base_rules")
        .when(col("script") == "None", "no_letters")
        .when(col("byte_share") > col("max_byte_share"), "byte_fallback")
        .when(deviation < -tolerance, "short_tokens")
        .when(deviation > tolerance, "long_tokens")
        .when(col("entropy_ratio") < col("min_entropy_ratio"), "low_entropy")
    )
    with_thresholds = lookup_join(with_band, bands, ["band"], "left")
    return with_thresholds.withColumns(
        {"rejected_by": rejected_by, "kept": rejected_by.isNull()}
    ).drop(*threshold_cols)
