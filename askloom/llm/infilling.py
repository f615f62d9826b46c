"""Fill-in-the-middle examples: a text's middle is moved to its end, so that a model learns to fill gaps.

An example is assembled by a secondary sort. Its text is cut into bounded *pieces*, each keyed by its
document and its position in the output. Pieces are partitioned by document and sorted within their
partition, so a task meets them in reading order and holds one at a time. To restore a text, the
pieces of its output are read for sentinels, keyed by their place in the original and sorted again
where they lie (Bavarian et al., 2022, for the two forms).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askloom.llm.tasks import SLICE_BYTES, iter_text_slices, sanitize_utf8
from askloom.operators.scaling import repartition_by_keys

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
PIECE_CHARS = 4_096

_EXAMPLE_KEYS = ["key", "example_hash"]
_SECTION_BITS = 40
_ROW_BYTES = 100

Piece = tuple[dict, str]
PieceReader = Callable[[Iterator[Piece]], Iterator[dict]]


@dataclass(frozen=True)
class Sentinels:
    """The marks that open the three sections. None may overlap another or itself, so joining never forges one."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        pairs = list(product(self.in_text_order(), repeat=2))
        nested = sum(one in other for one, other in pairs) > 3
        if nested or any(
            one.endswith(other[:size])
            for one, other in pairs
            for size in range(1, len(other))
        ):
            raise ValueError(
                "Sentinels must differ, and none may contain another or end as one begins."
            )

    def in_text_order(self) -> tuple[str, str, str]:
        """The marks in the order that their sections have in the original text."""
        return self.prefix, self.middle, self.suffix


def choose_split_points(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    infill_percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """One row per input row: `key`, `text`, its `n` code points, its `form`, `prefix_chars` and `middle_chars`.

    All choices come from the SHA-256 of seed and key, so every run and every retry makes the same ones.
    A text that is empty or holds a sentinel stays 'plain', with null cuts. A null text is empty, a
    null key is hashed as '', and other columns are ignored.
    """
    named = docs.select(
        col(key).alias("key"), coalesce(sanitize_utf8(text), lit("")).alias("text")
    )
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("key").cast("string")), 256)
    draws = [
        conv(substring(digest, 8 * at + 1, 8), 16, 10).cast("long") for at in range(4)
    ]
    n = col("n")
    marked = greatest(
        *(col("text").contains(mark) for mark in sentinels.in_text_order())
    )
    form = (
        when((n == 0) | marked | (draws[2] % 100 >= infill_percent), PLAIN)
        .when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    one = draws[0] % (n + 1)
    other = draws[1] % (n + 1)
    is_cut = col("form") != PLAIN
    cuts = {
        "prefix_chars": when(is_cut, least(one, other)),
        "middle_chars": when(is_cut, F.abs(one - other)),
    }
    return (
        named.withColumn("n", length("text").cast("long"))
        .withColumn("form", form)
        .withColumns(cuts)
    )


def _split_into_sorted_pieces(
    examples: DataFrame, text: str, sections: Column, piece_chars: int
) -> DataFrame:
    """Cut the sections, given in output order, into pieces and bring each example's together, by position."""
    one_piece = lit(f"(?s).{{1,{piece_chars}}}+")
    chunks = transform(
        sections, lambda section: regexp_extract_all(section, one_piece, 0)
    )
    described = examples.withColumn("example_hash", xxhash64("key", "form", text))
    listed = when(col(text) == "", array(lit(""))).otherwise(flatten(chunks))
    pieces = described.select(
        *described.drop(text).columns, posexplode(listed).alias("position", "piece")
    )
    return repartition_by_keys(pieces, ["example_hash"]).sortWithinPartitions(
        *_EXAMPLE_KEYS, "position"
    )


def build_output_pieces(
    cuts: DataFrame, sentinels: Sentinels = Sentinels(), piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """The examples of `choose_cuts` as sorted pieces of at most `piece_chars` code points. Texts are shuffled once.

    An empty text is one empty piece. Everything that reads pieces counts repeated rows once, and takes rows
    that share a key but not their text for separate examples. No rows give no pieces.
    """
    text = col("text")
    before = col("prefix_chars").cast("int")
    within = col("middle_chars").cast("int")
    prefix = concat(lit(sentinels.prefix), substr(text, lit(1), before))
    middle = concat(lit(sentinels.middle), substr(text, before + 1, within))
    suffix = concat(lit(sentinels.suffix), substr(text, before + within + 1))
    sections = (
        when(col("form") == PREFIX_FIRST, array(prefix, suffix, middle))
        .when(col("form") == SUFFIX_FIRST, array(suffix, prefix, middle))
        .otherwise(array(text))
    )
    return _split_into_sorted_pieces(cuts, "text", sections, piece_chars)


def _iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[Piece]]:
    """For each example of a sorted partition, a stream of its pieces and their other columns, once per position."""

    def once_each(rows: Iterator[dict]) -> Iterator[Piece]:
        for _, copies in groupby(rows, itemgetter("position")):
            row = next(copies)
            yield row, row.pop("piece")

    rows = (
        row
        for batch in batches
        for part in iter_text_slices(batch["piece"])
        for row in batch[part].to_pylist()
    )
    return (
        once_each(of_example)
        for _, of_example in groupby(rows, itemgetter(*_EXAMPLE_KEYS))
    )


def _map_examples(pieces: DataFrame, read: PieceReader, added: str) -> DataFrame:
    """The rows that `read` makes of each example's pieces, with the `added` columns for position and piece."""
    fields = StructType(
        [*pieces.drop("position", "piece").schema, *StructType.fromDDL(added)]
    )
    schema = to_arrow_schema(fields)

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for example in _iter_examples(batches):
            for row in read(example):
                rows.append(row)
                size += _ROW_BYTES + len(row.get("piece", ""))
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return pieces.mapInArrow(read_all, fields)


def _hash_pieces(pieces: Iterator[Piece]) -> Iterator[dict]:
    digest, last = hashlib.sha256(), {}
    for last, piece in pieces:
        digest.update(piece.encode())
    yield last | {"sha256": digest.hexdigest()}


def _concat_pieces(pieces: Iterator[Piece]) -> Iterator[dict]:
    rows, texts = zip(*pieces)
    yield rows[-1] | {"piece": "".join(texts)}


def _key_by_original_position(
    sentinels: Sentinels, pieces: Iterator[Piece]
) -> Iterator[dict]:
    """Strip the sentinels, even those that a cut runs through, and number the rest by section and then by order."""
    marks = sentinels.in_text_order()
    digest = hashlib.sha256()
    split = re.compile(f"({'|'.join(map(re.escape, marks))})").split
    openings = [mark[:size] for mark in marks for size in range(len(mark))]
    section, number, held, row = 0, 0, "", {}
    for row, piece in pieces:
        digest.update(piece.encode())
        parts = [piece]
        if row["form"] != PLAIN:
            parts = split(held + piece)
            held = max(filter(parts[-1].endswith, openings), key=len)
            parts[-1] = parts[-1].removesuffix(held)
        for at, part in enumerate(parts):
            if at % 2:
                section = marks.index(part)
            elif part:
                number += 1
                yield row | {
                    "position": section << _SECTION_BITS | number,
                    "piece": part,
                }
    if held:
        yield row | {"position": section << _SECTION_BITS | number + 1, "piece": held}
    yield row | {
        "position": len(marks) << _SECTION_BITS,
        "piece": "",
        "output_sha256": digest.hexdigest(),
    }


def restore_pieces(pieces: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """The sorted pieces of the original texts, found from those of the outputs and their `form` alone.

    The outputs are digested as they stream by: each example ends in an empty piece with its
    `output_sha256`. Pieces are sorted again, but not shuffled.
    """
    keyed = _map_examples(
        pieces,
        partial(_key_by_original_position, sentinels),
        "position long, piece string, output_sha256 string",
    )
    return keyed.sortWithinPartitions(*_EXAMPLE_KEYS, "position")


def compute_digests(pieces: DataFrame) -> DataFrame:
    """One row per example of some sorted pieces: the columns of its last piece, and the `sha256` of them all."""
    return _map_examples(pieces, _hash_pieces, "sha256 string").drop("example_hash")


def assemble_texts(pieces: DataFrame, name: str = "output") -> DataFrame:
    """One row per example of some sorted pieces, with their whole text as `name`. That text must fit in a row."""
    return (
        _map_examples(pieces, _concat_pieces, "piece string")
        .drop("example_hash")
        .withColumnRenamed("piece", name)
    )


def build_infill_examples(
    docs: DataFrame, sentinels: Sentinels = Sentinels(), **choices: object
) -> DataFrame:
    """The training texts: the rows of `choose_cuts`, which takes the `choices`, with `output` in place of `text`."""
    return assemble_texts(
        build_output_pieces(
            choose_split_points(docs, sentinels=sentinels, **choices), sentinels
        )
    )


def restore_texts(
    examples: DataFrame,
    sentinels: Sentinels = Sentinels(),
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """From the `key`, `form` and `output` of stored examples, each one's `key` and original `text`.

    A null output is empty, and a null form is 'plain'.
    """
    known = examples.select("key", "form", "output").fillna(
        {"form": PLAIN, "output": ""}
    )
    pieces = _split_into_sorted_pieces(known, "output", array("output"), piece_chars)
    return assemble_texts(restore_pieces(pieces, sentinels), "text").select(
        "key", "text"
    )
