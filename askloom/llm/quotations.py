"""Reconstruct chat conversations from the quoted text in email and forum replies.

Quoted sentences are matched by hash to their source message. This determines each reply's parent and
the reply order, after which the quotes can be removed. All processing runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    floor,
    format_string,
    get,
    inline,
    instr,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from askloom.llm.tasks import materialize
from askloom.operators.scaling import lookup_join, with_running_max

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = " \t>"
# These patterns scan every character, so they avoid backtracking and leading lookbehinds.
# An attribution is a line such as "On Monday, Kim wrote:" directly above a quote.
_ATTRIBUTION = r"(?:[^:\n]*+:)++(?<=\b(?:wrote|writes|said):)[ \t]*+\n(?=\s*+>)"
_BLANK_LINES = r"(?:[ \t]*+\n)*+"
_QUOTE = rf"(?:(?![ \t]*+>){_ATTRIBUTION}{_BLANK_LINES})?+(?:[ \t]*+>[^\n]*+\n?+)++{_BLANK_LINES}"
_FENCED_CODE = r"```[^\n]*+\n(?:(?!```)[^\n]*+\n)*+```[^\n]*+\n?+"
_UNQUOTED_LINES = rf"(?:{_FENCED_CODE}|(?![ \t]*+>|{_ATTRIBUTION})(?:[^\n]++\n?+|\n))++"
_SENTENCE_END = r"[.!?。！？](?:\s|(?<![.!?]))"


def _split_blocks(text: Column) -> Column:
    """Normalize line endings and split the text into quoted blocks (with attributions) and unquoted blocks."""
    for line_end in ("\r\n", "\r"):
        text = replace(text, lit(line_end), lit("\n"))
    return regexp_extract_all(
        coalesce(text, lit("")), lit(f"{_QUOTE}|{_UNQUOTED_LINES}"), 0
    )


def _is_attributed(block: Column) -> Column:
    return block.rlike(rf"\A(?![ \t]*+>){_ATTRIBUTION}")


def _parse_line(line: Column) -> Column:
    body = ltrim(line, lit(_QUOTE_MARKS))
    prefix = substring(line, 1, octet_length(line) - octet_length(body))
    return struct(
        octet_length(translate(prefix, " \t", "")).alias("level"), body.alias("body")
    )


def _merge_into_paragraphs(lines: Column) -> Column:
    """Merge consecutive lines at the same quote level into paragraphs, prefixed with that level and a space."""

    def unwrap_line(line: Column, previous: Column) -> Column:
        is_continuation = (line["level"] == previous["level"]) & (line["body"] != "")
        return concat(
            when(is_continuation, "").otherwise(concat(lit("\n"), line["level"])),
            lit(" "),
            line["body"],
        )

    joined = array_join(
        zip_with(lines, array_prepend(lines, lit(None)), unwrap_line), ""
    )
    return split(substr(joined, lit(2)), "\n")


def _extract_passages(paragraph: Column, block_index: Column) -> Column:
    level = substring_index(paragraph, " ", 1).cast("int")
    body = substr(paragraph, instr(paragraph, " "))

    def normalize(sentence: Column) -> Column:
        # Remove spaces first so the regex has few matches to replace.
        return regexp_replace(replace(lower(sentence), lit(" ")), r"[^\p{L}\p{N}]", "")

    def build_passage(normalized: Column) -> Column:
        hash_and_length = xxhash64(normalized).alias("passage"), length(
            normalized
        ).alias("chars")
        return struct(
            block_index.alias("block"), level.alias("level"), *hash_and_length
        )

    sentences = transform(split(body, _SENTENCE_END), normalize)
    symbols = array(translate(body, " \t", ""))
    return transform(
        array_remove(
            when(body.rlike(r"[\p{L}\p{N}]"), sentences).otherwise(symbols), ""
        ),
        build_passage,
    )


def with_passages(messages: DataFrame) -> DataFrame:
    """Parse `text` into `blocks` and `passages` (each sentence's `block`, quote `level`, hash and `chars`).

    Consecutive lines at the same quote level are merged first, and each sentence is normalized to
    lowercase letters and digits, so its hash does not depend on how an email client wrapped or indented
    it. A paragraph with no letters or digits, such as "?", is hashed by its symbols. Null text produces
    no blocks, and existing columns with the same names are replaced.
    """

    def parse_lines(block: Column) -> Column:
        has_code = block.startswith("```") | block.contains("\n```")
        prose = when(
            has_code, regexp_replace(block, r"(?md)^[ \t]*+>.*+", "")
        ).otherwise(block)
        return transform(
            split(regexp_replace(prose, f"(?md)^{_ATTRIBUTION}", ""), "\n"), _parse_line
        )

    def extract_block_passages(lines: Column, block_index: Column) -> Column:
        return flatten(
            transform(
                _merge_into_paragraphs(lines),
                lambda paragraph: _extract_passages(paragraph, block_index),
            )
        )

    passages = flatten(
        transform(transform("blocks", parse_lines), extract_block_passages)
    )
    return messages.withColumn("blocks", _split_blocks(col("text"))).withColumn(
        "passages", passages
    )


def _build_placeholder_passages(passages: Column, min_level: Column) -> Column:
    """Build placeholder passages that identify quote-only messages by their quoted content and quote level.

    `min_level` is the shallowest level quoted. A quote-only message gets a placeholder at level 0, and a
    message whose quote has no text at level 1 gets one at level 1.
    """
    quoted = F.filter(passages, lambda passage: passage["level"] == min_level)
    chars = aggregate(quoted["chars"], lit(0), lambda acc, x: acc + x).alias("chars")

    def build_placeholder(level: int) -> Column:
        passage_hash = xxhash64(quoted["passage"], min_level - level).alias("passage")
        return struct(
            get(quoted, 0)["block"].alias("block"),
            lit(level).alias("level"),
            passage_hash,
            chars,
        )

    is_quote_only = (min_level > 0) & ~array_contains(passages["level"], 0)
    return array_compact(
        array(
            when(is_quote_only, build_placeholder(0)),
            when(min_level > 1, build_placeholder(1)),
        )
    )


def _deduplicate_by_id(messages: DataFrame) -> DataFrame:
    """Keep one row per ID. Duplicates are rare, so check for them first to avoid shuffling the text."""
    if messages.groupBy("id").count().filter("count > 1").isEmpty():
        return messages
    first_row = F.min(struct("sent", "role", "blocks", "topic", "passages")).alias(
        "first"
    )
    return materialize(messages.groupBy("id").agg(first_row).select("id", "first.*"))


def _resolve_ambiguous_quotes(occurrences: DataFrame, passages: DataFrame) -> DataFrame:
    """Resolve the `parent` of quoted passages that have multiple possible source messages.

    Prefer the most recent earlier source whose own quotes match this quote's next nesting level, and fall
    back to the most recent earlier source. Occurrences are range-partitioned so that a very common
    passage does not cause skew.
    """
    quotes_by_outer_level = passages.filter("level > 0").groupBy(
        "message", (col("level") - 1).alias("level")
    )
    contexts = quotes_by_outer_level.agg(
        F.sum(shiftright("passage", 24)).alias("context")
    )
    with_context = occurrences.join(contexts, ["message", "level"], "left").withColumn(
        "context", explode(array_distinct(array(lit(0), zeroifnull("context"))))
    )
    sort_keys = ["passage", "context", "message"]
    partitioned = materialize(
        with_context.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    candidates = partitioned.withColumn(
        "parent", when(col("level") == 0, col("message"))
    )
    matched = with_running_max(
        candidates, sort_keys[:2], col("range"), ["message", desc("level")], "parent"
    )
    best_parent = F.max(struct(col("context") != 0, "parent"))["parent"].alias("parent")
    return (
        matched.filter("level > 0 AND parent IS NOT NULL")
        .groupBy(occurrences.columns)
        .agg(best_parent)
    )


def _match_quotes_to_sources(messages: DataFrame) -> DataFrame:
    """Match quoted passages to their source (`parent`), an earlier message in the same topic."""
    with_depth = messages.withColumn(
        "depth", array_min(array_remove("passages.level", 0))
    )
    placeholders = _build_placeholder_passages(col("passages"), col("depth"))
    passages = with_depth.select(
        "message", "topic", inline(concat("passages", placeholders))
    )
    passages = passages.withColumn(
        "passage", xxhash64("topic", "passage", "chars")
    ).drop("topic")
    sources = (
        passages.filter("level = 0")
        .groupBy("passage")
        .agg(
            F.min("message").alias("parent"),
            (F.min("message") != F.max("message")).alias("is_contested"),
        )
    )
    occurrences = materialize(
        lookup_join(passages, sources, ["passage"]).filter(
            "is_contested OR level > 0 AND parent < message"
        )
    )
    resolved, ambiguous = (
        occurrences.filter(condition).drop("is_contested")
        for condition in ("NOT is_contested", "is_contested")
    )
    if not ambiguous.isEmpty():
        resolved = resolved.unionByName(
            _resolve_ambiguous_quotes(ambiguous.drop("parent"), passages)
        )
    return resolved


def _find_parents(messages: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Return each reply's `parent`, quote level, quoted length and all blocks matched to a source (`traced`)."""
    sources = (
        _match_quotes_to_sources(messages)
        .groupBy("message", "level", "parent")
        .agg(F.sum("chars").alias("quoted_chars"), collect_set("block").alias("blocks"))
    )
    best_matches = (
        sources.filter(col("quoted_chars") >= min_quoted_chars)
        .groupBy("message")
        .agg(
            F.max(
                struct(
                    -col("level"),
                    "quoted_chars",
                    "parent",
                    col("level").alias("quote_level"),
                )
            ).alias("best"),
            array_distinct(flatten(collect_set("blocks"))).alias("traced"),
        )
    )
    return best_matches.select(
        "message", "best.parent", "best.quote_level", "best.quoted_chars", "traced"
    )


def _compute_chain_positions(links: DataFrame) -> DataFrame:
    """Given each `id` and its predecessor (`head`), return the root of its chain (`head`) and its position (`turn`).

    Uses pointer jumping, which doubles the distance covered in each iteration. No two unresolved rows
    point to the same message, so the join has no hot keys.
    """
    positions = materialize(
        links.withColumns({"turn": lit(1).cast("long"), "open": lit(True)})
    )
    while not positions.filter("open").isEmpty():
        ancestors = positions.select(
            col("id").alias("head"), struct("head", "turn", "open").alias("earlier")
        )
        updated = (
            positions.filter("open")
            .join(ancestors, "head", "left")
            .select(
                "id",
                coalesce("earlier.head", "head").alias("head"),
                (col("turn") + coalesce("earlier.turn", lit(0))).alias("turn"),
                coalesce("earlier.open", lit(False)).alias("open"),
            )
        )
        positions = materialize(positions.filter("NOT open").unionByName(updated))
    return positions.drop("open")


def _extract_reply_text(escaped: bool) -> Column:
    def is_reply_text(block: Column, block_index: Column) -> Column:
        return ~(
            array_contains("traced", block_index) & block.rlike(r"\A[ \t]*+>")
        ).eqNullSafe(True)

    text = array_join(F.filter("blocks", is_reply_text), "")
    return btrim(
        regexp_replace(text, r"(?md)^\\(?=\\*+[ \t]*+>)", "") if escaped else text,
        lit(" \t\n"),
    )


def link_quotations(
    messages: DataFrame,
    key: str = "message_id",
    sent: str = "sent_at",
    role: str = "role",
    text: str = "text",
    topic: str | None = None,
    min_quoted_chars: int = 1,
    escaped: bool = False,
) -> DataFrame:
    """Thread messages into conversations in which each turn replies to the previous one.

    Returns `conversation_id` (the ID of its first message), zero-based `turn`, `message_id`, `parent_id`,
    `quote_level`, `quoted_chars`, `role` and `text` with quotes and surrounding whitespace removed. A quote
    is removed only if it follows an attribution or matches an earlier message. Other lines starting with
    '>', and all fenced code, are kept as reply text. If `escaped` is true, the backslash escaping such
    lines is removed.

    A message's parent is the earlier message that it quotes at the shallowest level, so if a message is
    missing, nested quotes link its reply to the next ancestor. Ties are broken by quoted length, then by
    recency. The parent must be quoted for at least `min_quoted_chars` letters and digits and, if a `topic`
    column is given, have the same topic. A parent's first reply continues its conversation, and each later
    reply starts a new one. When several messages contain the same original text, the source is
    disambiguated by nested quotes and then by timestamp. A quote-only message, such as a forward without
    comment, is identified by its quoted content. A message with neither original nor quoted text cannot be
    quoted and forms its own conversation.

    Messages are ordered by `sent`, nulls first, and then by key. Rows are deduplicated by key, keeping the
    first by `sent`, role, original text, topic and passages. Null keys are deduplicated the same way but
    are never linked. Null text is treated as empty, null topics form a single topic, other columns are
    ignored, and empty input returns no rows.

    Each message is parsed once, before any shuffle. Its attributed quotes are shuffled only as hashes.
    """
    column_mapping = {"id": key, "sent": sent, "role": role, "text": text}
    topic_col = (col(topic) if topic else lit(0)).alias("topic")
    renamed = messages.select(
        *(col(name).alias(alias) for alias, name in column_mapping.items()), topic_col
    )
    unattributed_blocks = transform(
        "blocks", lambda block: when(~_is_attributed(block), block)
    )
    deduplicated = _deduplicate_by_id(
        materialize(
            with_passages(renamed)
            .withColumn("blocks", unattributed_blocks)
            .drop("text")
        )
    )
    keyed_messages = deduplicated.filter("id IS NOT NULL").withColumn(
        "message", struct("sent", "id")
    )
    parents = materialize(_find_parents(keyed_messages, min_quoted_chars))
    first_replies = parents.groupBy(col("parent.id").alias("head")).agg(
        F.min("message")["id"].alias("id")
    )
    replies = parents.withColumns(
        {"id": col("message.id"), "parent_id": col("parent.id")}
    )
    return (
        deduplicated.join(replies, "id", "left")
        .join(_compute_chain_positions(first_replies), "id", "left")
        .select(
            coalesce("head", "id").alias("conversation_id"),
            coalesce("turn", lit(0)).alias("turn"),
            col("id").alias("message_id"),
            "parent_id",
            "quote_level",
            "quoted_chars",
            "role",
            _extract_reply_text(escaped).alias("text"),
        )
    )


def format_conversations(
    turns: DataFrame, turns_per_part: int = 64, template: str = TURN_TEMPLATE
) -> DataFrame:
    """Render the output of `link_quotations` as chat text, splitting long conversations to bound row size.

    Returns `conversation_id`, zero-based `part`, `replies_to` (the parent of the part's first message),
    `n_turns`, `message_ids` and `chat`, which is `template` formatted with each turn's role ('unknown'
    if null) and text.
    """
    line = format_string(
        template, coalesce(col("role").cast("string"), lit("unknown")), "text"
    )
    parts = turns.groupBy(
        "conversation_id", floor(col("turn") / turns_per_part).alias("part")
    )
    aggregated = parts.agg(
        sort_array(
            collect_list(struct("turn", "message_id", "parent_id", line.alias("line")))
        ).alias("turns")
    )
    return aggregated.select(
        "conversation_id",
        "part",
        col("turns")[0]["parent_id"].alias("replies_to"),
        size("turns").alias("n_turns"),
        col("turns.message_id").alias("message_ids"),
        array_join("turns.line", "").alias("chat"),
    )
