"""Question text normalisation and paraphrase detection.

Text similarity is unreliable here: "How was the delivery?" and "How was the invoice?" differ by one
word but must not match, while "How would you describe X?" and "Which answer fits X best?" barely
overlap. Instead, each text is reduced to normalised tokens (the `gist` column), which are matched exactly.
Different token sequences match only through paraphrase templates learned from human judgements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from askloom.operators.scaling import lookup_join
from askloom.session import materialize_as_parquet

# Stop words: English articles and polite fillers that do not affect a question's meaning.
FUNCTION_WORDS = ("a", "an", "the", "our", "please", "overall")
# Inflections of an English auxiliary share a lemma. Different auxiliaries, such as "did" and "would", stay distinct.
AUXILIARY_FORMS = {
    "be": ("am", "is", "are", "was", "were", "been"),
    "do": ("does", "did"),
    "have": ("has", "had"),
}
# A sentence is boilerplate if it never appears alone and occurs in at least this many distinct wordings and surveys.
STOCK_WORDINGS, STOCK_SURVEYS = 4, 3
# Minimum number and fraction of labelled subjects that must support a paraphrase rule for it to be accepted.
REPHRASING_SUBJECTS = 3
REPHRASING_AGREEMENT = 0.75

_PIPED_TEXT = r"\$\{[^}]*\}"
_SENTENCE_END = r"[?!:…\n\p{So}]|\.(?![0-9])|(?<=\p{L})>"
_TOKEN = (
    r"[\p{L}\p{M}]+[+#*]*|\p{Sc}?\p{N}+(?:\.\p{N}+)?[%+\p{Sc}]?|[<>=≤≥](?=\s*\p{N})"
)
# A capital A after a lowercase word is a name, as in "vitamin A", rather than an article.
_LETTER_A = r"(?<=\p{Ll} )A\b"


def _extract_content_words(sentence: Column) -> Column:
    def lemmatise(word: Column) -> Column:
        return coalesce(
            *(
                when(word.isin(*forms), lemma)
                for lemma, forms in AUXILIARY_FORMS.items()
            ),
            word,
        )

    words = F.filter(
        regexp_extract_all(sentence, lit(_TOKEN), 0),
        lambda word: ~word.isin(*FUNCTION_WORDS),
    )
    return transform(words, lemmatise)


def normalise_question_texts(questions: DataFrame) -> DataFrame:
    """Normalise `QuestionText` into an ordered array of content words (`gist`) for each `text_id`.

    Ignores case, punctuation, piped text, stop words and boilerplate sentences such as "Pick one or skip."
    If a text is entirely boilerplate, its least frequent sentence is kept. Texts with no tokens are dropped.
    When several texts share an ID, the one with the fewest leading capitals is used.
    """
    cleaned_text = regexp_replace(
        regexp_replace("QuestionText", _PIPED_TEXT, " "), _LETTER_A, "ª"
    )
    raw_sentences = split(lower(cleaned_text), _SENTENCE_END)
    sentences = array_distinct(
        F.filter(
            transform(raw_sentences, _extract_content_words),
            lambda words: size(words) > 0,
        )
    )
    unique_texts = questions.groupBy("text_id").agg(
        F.max("QuestionText").alias("QuestionText")
    )
    parsed = unique_texts.select("text_id", sentences.alias("sentences"))
    texts = lookup_join(
        questions.select("SurveyID", "text_id").distinct(), parsed, ["text_id"]
    )
    enriched = texts.withColumns(
        {"wording": xxhash64("sentences"), "alone": size("sentences") == 1}
    )
    occurrences = enriched.select(
        "SurveyID",
        "text_id",
        "wording",
        "alone",
        posexplode_outer("sentences").alias("at", "words"),
    )
    occurrences = materialize_as_parquet(
        occurrences.dropna(subset="words").withColumn("sentence", xxhash64("words"))
    )

    n_wordings = count_distinct("wording")
    is_boilerplate = (
        ~F.max("alone")
        & (n_wordings >= STOCK_WORDINGS)
        & (count_distinct("SurveyID") >= STOCK_SURVEYS)
    )
    sentence_stats = occurrences.groupBy("sentence").agg(
        n_wordings.alias("wordings"), is_boilerplate.alias("is_stock")
    )
    flagged = lookup_join(
        occurrences.select("text_id", "at", "words", "sentence").distinct(),
        sentence_stats,
        ["sentence"],
    )
    text_tokens = flagged.groupBy("text_id").agg(
        flatten(
            sort_array(collect_list(when(~col("is_stock"), struct("at", "words"))))[
                "words"
            ]
        ).alias("own"),
        F.min(struct("wordings", "at", "words"))["words"].alias("rarest"),
    )
    return text_tokens.select(
        "text_id",
        when(size("own") > 0, col("own")).otherwise(col("rarest")).alias("gist"),
    )


def _find_common_spans(tokens_a: Column, tokens_b: Column) -> Column:
    """Return the zero-based start offsets and `length` of each maximal span common to two token arrays."""

    def match_span(start_a: Column, start_b: Column) -> Column:
        suffixes = (
            F.slice(tokens, start + 1, size(tokens))
            for tokens, start in ((tokens_a, start_a), (tokens_b, start_b))
        )
        matches = array_append(zip_with(*suffixes, lambda a, b: a.eqNullSafe(b)), False)
        is_span_start = (tokens_a[start_a] == tokens_b[start_b]) & ~(
            get(tokens_a, start_a - 1) == get(tokens_b, start_b - 1)
        ).eqNullSafe(True)
        length = (array_position(matches, False) - 1).cast("int").alias("length")
        return when(
            is_span_start, struct(start_a.alias("at_a"), start_b.alias("at_b"), length)
        )

    def find_spans_from(_: Column, start_a: Column) -> Column:
        return array_compact(
            transform(tokens_b, lambda _, start_b: match_span(start_a, start_b))
        )

    return flatten(transform(tokens_a, find_spans_from))


def _learn_paraphrase_templates(
    nodes: DataFrame, labelled_pairs: DataFrame
) -> DataFrame:
    """Return the pairs of equivalent templates (`frame`, `other_frame`) supported by human judgements.

    A template consists of the tokens `before` and `after` a subject.
    """
    pairs = labelled_pairs.filter("a != b").groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    pair_scores = pairs.agg(avg(col("is_same").cast("int")).alias("same"))
    templates = []
    for side in "ab":
        tokens_col = f"gist_{side}"
        start = col(f"at_{side}")
        pair_scores = lookup_join(pair_scores, nodes.toDF(side, tokens_col), [side])
        suffix = F.slice(tokens_col, start + col("length") + 1, size(tokens_col))
        templates.append(
            struct(F.slice(tokens_col, 1, start).alias("before"), suffix.alias("after"))
        )
    aligned = pair_scores.select(
        "*", inline(_find_common_spans(col("gist_a"), col("gist_b")))
    )
    rule_columns = [
        least(*templates).alias("frame"),
        greatest(*templates).alias("other_frame"),
    ]
    subject = F.slice("gist_a", col("at_a") + 1, col("length"))
    candidates = aligned.filter(col("length") < least(size("gist_a"), size("gist_b")))
    by_subject = candidates.groupBy(*rule_columns, subject).agg(
        (avg("same") > 0.5).alias("same")
    )
    support = by_subject.groupBy("frame", "other_frame").agg(
        count_if("same").alias("yes"), count("*").alias("all")
    )
    return support.filter(
        col("yes")
        >= greatest(lit(REPHRASING_SUBJECTS), REPHRASING_AGREEMENT * col("all"))
    )


def find_paraphrase_links(nodes: DataFrame, labelled_pairs: DataFrame) -> DataFrame:
    """Return links (`a`, `b`) between nodes whose `gist` has the same subject, of any length, in equivalent templates.

    `labelled_pairs` holds `is_same` labels for node pairs `a` and `b`; a pair's shared tokens are its subject.
    Templates are equivalent only if labelled so for several subjects, so one labelling error cannot create a link.
    Each `gist` is joined only to templates that start and end the same way, then rewritten and matched exactly.
    """
    nodes = materialize_as_parquet(nodes.dropna())
    tokens = col("gist")
    rules = materialize_as_parquet(
        _learn_paraphrase_templates(nodes, labelled_pairs)
    ).withColumn(
        "outline",
        xxhash64(
            "frame.before", coalesce(try_element_at("frame.after", lit(-1)), lit(""))
        ),
    )
    endings = lit(""), element_at(tokens, -1)
    blocking_keys = transform(
        tokens,
        lambda _, i: array(
            *(xxhash64(F.slice(tokens, 1, i), ending) for ending in endings)
        ),
    )
    candidates = lookup_join(
        nodes.withColumn("outline", explode(flatten(blocking_keys))), rules, ["outline"]
    )
    prefix = col("frame.before")
    suffix = col("frame.after")
    subject = F.slice(
        tokens,
        size(prefix) + 1,
        greatest(size(tokens) - size(prefix) - size(suffix), lit(1)),
    )
    rewritten = candidates.filter(concat(prefix, subject, suffix) == tokens).select(
        col("node").alias("a"),
        concat("other_frame.before", subject, "other_frame.after").alias("gist"),
    )
    return rewritten.join(nodes.toDF("b", "gist"), "gist").drop("gist")
