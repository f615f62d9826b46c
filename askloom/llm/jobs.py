"""Jobs that run the corpus operators on the tables in a data directory with default settings.

Tables: `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    crc32,
    element_at,
    every,
    isnotnull,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
    try_sum,
    when,
)

from askloom.llm.content_archive import archive_pages, list_captures
from askloom.llm.decontamination import find_leaks
from askloom.llm.fertility import apply_bands, fit_bands, measure_fertility
from askloom.llm.infilling import (
    choose_split_points,
    compute_digests,
    build_output_pieces,
    restore_pieces,
)
from askloom.llm.language_codes import fit_language_code, identify_language
from askloom.llm.minhash import group_similar_documents
from askloom.llm.pieces import encode_with_offsets
from askloom.llm.quality_network import fit_quality_network, score_quality
from askloom.llm.repeats import remove_repeats
from askloom.llm.simhash import find_near_duplicate_groups
from askloom.llm.tasks import materialize
from askloom.llm.vector_codes import encode_vectors, fit_codebooks
from askloom.llm.vocabularies import SENTENCEPIECE_MODEL
from askloom.llm.warc import read_warc, write_warc
from askloom.operators.scaling import lookup_join, spread
from askloom.session import resolve_output_dir
from askloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is one small file."""
    return spread(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and its language's tokeniser fertility bands."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    metrics = materialize(measure_fertility(docs).drop("text"))
    return apply_bands(metrics, materialize(fit_bands(metrics))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
        "band",
        "chars_per_token",
        "byte_share",
        "token_entropy",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str = SENTENCEPIECE_MODEL
) -> DataFrame:
    """Encode and decode each document, and hash both results so that runs can be compared.

    `spanned_bytes` is the number of bytes of the original text covered by the token spans.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_with_offsets(docs, model_path=model_path, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("offsets", -1) - element_at("offsets", 1))
        .cast("long")
        .alias("spanned_bytes"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, holding out the labels of a fifth of the documents from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(0, 5)
    network = fit_quality_network(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, rebuild WARC files from it, and list their captures."""
    job_dir = resolve_output_dir(spark, output_dir, "page_captures")
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = archive_pages(pages).store(f"{job_dir}/archive")
    write_warc(archive.records(), f"{job_dir}/warc")
    captures = list_captures(read_warc(spark, f"{job_dir}/warc"))
    return captures.withColumns(
        {name: col(name).cast("long") for name in ("page_id", "refers_to")}
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_code(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated 50-word spans, then count each document's removed words and hash the remaining text."""
    deduplicated = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    single_spaced = regexp_replace(
        coalesce("text", lit("")), r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of quoted items and the closest match.

    `coverage` is the largest fraction of any item found in the document, so it also reveals partial matches.
    """
    docs = read_documents(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        count_if("quoted").alias("n_items"),
        F.min(
            when(
                col("quoted"), struct("edits", "item_id", "start", "stop", "item_chars")
            )
        ).alias("closest"),
        F.max("coverage").alias("coverage"),
    )
    doc_stats = (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return doc_stats.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "closest.*",
        "coverage",
    )


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to a fill-in-the-middle example, restore the original, and hash both texts."""
    pieces = build_output_pieces(choose_split_points(read_documents(spark, data_dir)))
    digests = compute_digests(restore_pieces(pieces))
    return digests.withColumnsRenamed({"key": "doc_id", "sha256": "restored_sha256"})


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each valid embedding to eight bytes, and report the error per vector and summed per label."""
    vectors = spread(read_corpus_table(spark, data_dir, "embeddings"))
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = materialize(
        encode_vectors(vectors, codebooks).select(
            "vec_id", "code", "error", struct("label").alias("label")
        )
    )
    label_error = when(every(isnotnull("error")), try_sum("error")).alias("label_error")
    return lookup_join(
        encoded, materialize(encoded.groupBy("label").agg(label_error)), ["label"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def minhash_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group documents by Jaccard similarity of five-word shingles, and mark the first of each group as `kept`."""
    groups = group_similar_documents(
        read_documents(spark, data_dir), threshold=threshold
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
