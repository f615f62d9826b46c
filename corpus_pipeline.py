"""Convert raw documents to training tokens: filter by language, deduplicate, decontaminate, encode.

    spark-submit corpus_pipeline.py <data folder> <output folder>

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns. Every stage accepts empty input, processes texts of any length without truncation,
and passes through extra columns of any name unless documented otherwise.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from askloom.folders import list_completed_subfolders
from askloom.llm.decontamination import drop_contaminated_docs, find_leaks
from askloom.llm.jobs import read_corpus_table
from askloom.llm.language_codes import fit_language_code, identify_language
from askloom.llm.pieces import encode_with_offsets
from askloom.llm.repeats import remove_repeats
from askloom.llm.simhash import drop_near_duplicates
from askloom.llm.tasks import low_disk_usage_conf
from askloom.operators.scaling import spread
from askloom.session import build_session, resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not confidently identified as a language found in `lang`.

    The language model is fitted on the input documents. Those with a null `lang` are classified like any
    other. If no document has a language label, classification is skipped and every text with a letter is kept.
    Texts in unknown languages and random letters are dropped. Duplicate rows are kept or dropped together.
    """
    model = fit_language_code(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified = identify_language(
        docs.select(struct("*").alias("doc")), model, "doc.text"
    )
    return identified.filter("NOT ambiguous").select("doc.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster of exact and near duplicates.

    Null and blank texts count as duplicates of each other, as do identical rows. Null IDs sort last, and
    ties between equal IDs are broken by a hash.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and update `n_chars`.

    A document is dropped if all its words are removed. Null texts are kept, rows with null IDs are excluded
    from matching, and rows with the same ID, including duplicate rows, are not matched against each other.
    """
    metadata = struct("*").withField("text", lit(""))
    deduplicated = remove_repeats(docs.select("doc_id", "text", metadata.alias("doc")))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("doc.n_chars"))
    doc = col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an entire item from the `benchmark` table, allowing up to 10% of it to differ.

    Null texts and null items never match. Rows with the same ID, including null, are kept or dropped together.
    """
    return drop_contaminated_docs(
        docs,
        find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark")).filter(
            "quoted"
        ),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece `ids`, their byte `offsets` in its text, and `n_tokens`.

    Existing columns with these names are overwritten. Null texts have no tokens. All rows are encoded regardless of ID.
    """
    return encode_with_offsets(docs).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes Parquet to `<output_dir>/<stage>.<attempt>`, which the next stage reads. Rerunning
    with the same `output_dir` after an interruption skips the completed stages.
    """
    base_path = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_dirs = {
        attempt.partition(".")[0]: attempt
        for attempt in list_completed_subfolders(spark, base_path)
    }
    for name, stage in STAGES:
        if name not in stage_dirs:
            stage_output, stage_dirs[name] = (
                stage(spark, spread(docs), sf_dir),
                f"{name}.{uuid.uuid4().hex[:8]}",
            )
            with low_disk_usage_conf(spark):
                stage_output.write.parquet(f"{base_path}/{stage_dirs[name]}")
        docs = spark.read.parquet(f"{base_path}/{stage_dirs[name]}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:]).drop("ids", "offsets").show()
