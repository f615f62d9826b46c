"""Unsupervised topic modelling for free-text answers.

Survey comments are too short for per-document topic models, so topics are learned from word
co-occurrence across all answers. Co-occurrence across neighbouring clauses suggests a shared subject.
Within a clause it may only reflect a set phrase ("went wrong twice"), so it is downweighted as a
word's cross-clause count grows. Stop words co-occur evenly with all words and drop out, so no
language-specific stop list is needed.

Word affinities form a sparse matrix. Spark's ALS factorises it into low-dimensional word vectors,
k-means clusters those into topics, and each answer is assigned a topic by a weighted vote of its words.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    md5,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from askloom.functions.text import words
from askloom.operators.scaling import lookup_join
from askloom.session import (
    materialize_as_parquet,
    empty_dataframe,
    get_shuffle_partitions,
)

NO_TOPIC = 0
_CLAUSE_END = r"[,;:.!?()\n…]+"
# Pair each word with at most this many following words, keeping the cost linear in answer length.
_CONTEXT_WINDOW = 12
# Cap on the total co-occurrence weight of one answer, regardless of its length.
_ANSWER_WEIGHT = 100
# Cross-clause co-occurrence count at which a word's within-clause weight is halved.
_WEIGHT_DECAY = 10
_LEAST_AFFINITY, _LEAST_WEIGHT = 0.3, 0.1
_LABEL_WORDS = 6


def _count_cooccurrences(texts: DataFrame) -> DataFrame:
    """Compute the weighted count `n` of answers where word `a` closely precedes `b`, `across` or within clauses."""

    def tokenize_clause(clause: Column, clause_index: Column) -> Column:
        return transform(
            words(clause),
            lambda word: struct(word.alias("word"), clause_index.alias("clause")),
        )

    def build_context_pairs(a: Column, index: Column) -> Column:
        def build_pair(b: Column) -> Column:
            return struct(
                (a["clause"] != b["clause"]).alias("across"),
                a["word"].alias("a"),
                b["word"].alias("b"),
            )

        following = transform(
            sequence(index + 1, index + _CONTEXT_WINDOW), lambda i: get("placed", i)
        )
        return transform(array_compact(following), build_pair)

    tokenized = texts.select(
        "count",
        flatten(transform(split("text", _CLAUSE_END), tokenize_clause)).alias("placed"),
        "text_id",
    )
    pairs = tokenized.select(
        "text_id",
        "count",
        size("placed").alias("words"),
        inline(flatten(transform("placed", build_context_pairs))),
    )
    max_pairs = col("words") * least((col("words") - 1) / 2, lit(_CONTEXT_WINDOW))
    weight = col("count") * least(lit(1), _ANSWER_WEIGHT / max_pairs)
    return (
        pairs.distinct()
        .groupBy("across", "a", "b")
        .agg(F.round(F.sum(weight), 6).alias("n"))
    )


def _compute_pmi(cooccurrences: DataFrame) -> DataFrame:
    """Compute pointwise mutual information for word pairs, discounting each count by its standard error."""
    symmetric = cooccurrences.selectExpr(
        "across", "stack(2, a, b, n, 0D, b, a, 0D, n) AS (a, b, leads, follows)"
    )
    marginals = symmetric.groupBy("across", col("a").alias("word")).agg(
        *(F.sum(direction).alias(direction) for direction in ("leads", "follows"))
    )
    cross_clause_count = F.sum(
        when(col("across"), col("leads") + col("follows")).otherwise(0)
    )
    marginals = marginals.select(
        "across",
        "word",
        struct(
            "leads",
            "follows",
            cross_clause_count.over(Window.partitionBy("word")).alias("met"),
        ),
    )
    pairs = symmetric.groupBy("across", "a", "b").agg(
        F.sum(col("leads") + col("follows")).alias("n")
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, marginals.toDF("across", side, f"of_{side}"), ["across", side]
        )
    pairs = pairs.join(
        broadcast(cooccurrences.groupBy("across").agg(F.sum("n").alias("total"))),
        "across",
    )

    # Some words tend to end a clause and others to start one, so order matters across clauses.
    ordered_product = expr("of_a.leads * of_b.follows + of_a.follows * of_b.leads")
    unordered_product = expr(
        "(of_a.leads + of_a.follows) * (of_b.leads + of_b.follows) / 2"
    )
    expected_count = when(col("across"), ordered_product).otherwise(
        unordered_product
    ) / col("total")
    pmi = log(greatest((col("n") - sqrt("n") + 1) / (expected_count + 1), lit(1)))
    weight = when(col("across"), 1).otherwise(
        1 / (1 + greatest("of_a.met", "of_b.met") / _WEIGHT_DECAY)
    )
    scores = pairs.select("across", "a", "b", (weight * pmi).alias("affinity"))
    # Add self-affinities. Without them, words that share context words but never a clause, such as
    # nouns on the same subject, would not cluster together.
    diagonal = (
        scores.filter("NOT across")
        .groupBy("a", col("a").alias("b"))
        .agg(F.max("affinity").alias("affinity"))
    )
    affinities = (
        scores.drop("across")
        .unionByName(diagonal)
        .groupBy("a", "b")
        .agg(F.round(F.sum("affinity"), 4).alias("affinity"))
    )
    return affinities.filter(col("affinity") > _LEAST_AFFINITY)


def _fit_word_vectors(affinities: DataFrame, rank: int, seed: int) -> DataFrame:
    """Fit ALS and return each word's unit vector (`features`) and `weight`, dropping low-weight words."""
    if affinities.isEmpty():
        return empty_dataframe(affinities.sparkSession, "word string")
    hashed = affinities.withColumns({"user": F.hash("a"), "item": F.hash("b")})
    als = ALS(
        rank=rank,
        implicitPrefs=True,
        alpha=3.0,
        regParam=0.01,
        seed=seed,
        ratingCol="affinity",
    )
    model = als.setNumBlocks(get_shuffle_partitions(affinities.sparkSession)).fit(
        hashed
    )
    factors = model.userFactors.toDF("user", "left").join(
        model.itemFactors.toDF("user", "right"), "user"
    )
    dot_product = aggregate(
        zip_with("left", "right", lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )
    vectors = (
        hashed.select(col("a").alias("word"), "user")
        .distinct()
        .join(factors, "user")
        .select(
            "word",
            array_to_vector(zip_with("left", "right", lambda x, y: x + y)).alias(
                "vector"
            ),
            F.round(dot_product, 3).alias("weight"),
        )
    )
    return Normalizer(inputCol="vector", outputCol="features").transform(
        vectors.filter(col("weight") > _LEAST_WEIGHT)
    )


def _cluster_words(vectors: DataFrame, topics: int, seed: int) -> DataFrame:
    if vectors.isEmpty():
        return empty_dataframe(
            vectors.sparkSession, "word string, topic int, weight double"
        )
    clustered = (
        KMeans(k=topics, weightCol="weight", initSteps=4, seed=seed)
        .fit(vectors)
        .transform(vectors)
    )
    return clustered.select("word", (col("prediction") + 1).alias("topic"), "weight")


def _get_top_terms(word_weights: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("weight"), "word")
    )
    top_words = word_weights.withColumn("place", rank).filter(
        col("place") <= _LABEL_WORDS
    )
    terms = array_join(sort_array(collect_list(struct("place", "word")))["word"], ", ")
    return top_words.groupBy("topic").agg(terms.alias("topic_terms"))


def assign_comment_topics(
    comments: DataFrame, topics: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each row's `text` a 1-based `topic`, with the topic's top terms and share of the weighted vote.

    The model is trained on all answers and the full vocabulary. Answers with no topic words, such as
    numbers or "nothing", get topic 0 and no terms.
    """
    answers = materialize_as_parquet(comments.withColumn("text_id", unhex(md5("text"))))
    texts = materialize_as_parquet(answers.groupBy("text_id", "text").count())
    affinities = materialize_as_parquet(
        _compute_pmi(materialize_as_parquet(_count_cooccurrences(texts)))
    )
    word_weights = _cluster_words(
        materialize_as_parquet(_fit_word_vectors(affinities, topics, seed)),
        topics,
        seed,
    )

    text_words = texts.select(
        "text_id", explode(array_distinct(words(col("text")))).alias("word")
    )
    votes = (
        lookup_join(text_words, word_weights, ["word"])
        .groupBy("text_id", "topic")
        .agg(F.round(F.sum("weight"), 3).alias("vote"))
    )
    best_topics = votes.groupBy("text_id").agg(
        min_by("topic", struct(-col("vote"), "topic")).alias("topic"),
        (F.max("vote") / F.round(F.sum("vote"), 3)).alias("topic_share"),
    )
    labelled_topics = best_topics.join(broadcast(_get_top_terms(word_weights)), "topic")
    assigned = lookup_join(answers, labelled_topics, ["text_id"], "left").fillna(
        NO_TOPIC, "topic"
    )
    return assigned.select(*comments.columns, "topic", "topic_terms", "topic_share")
