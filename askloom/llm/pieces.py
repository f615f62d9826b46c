"""SentencePiece encoding with each token's byte offsets in the original text.

Normalisation changes lengths, so offsets in the normalised text do not match those in the original.
`Normaliser` therefore records an alignment. The normalised text is tokenised with the model's own merges,
and each token boundary is mapped back through the alignment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from askloom.llm.arrays import to_int_list_array, lengths_to_offsets
from askloom.llm.normaliser import Normaliser, without_normaliser
from askloom.llm.tasks import sanitize_utf8, with_computed_columns
from askloom.llm.texts import encode_utf8
from askloom.llm.vocabularies import (
    SENTENCEPIECE_MODEL,
    load_sentencepiece_processor,
    read_vocabulary,
)


def _compute_piece_widths(model: bytes) -> np.ndarray:
    """Return the width in normalised bytes of each token id; 0 for the unknown token, whose width varies."""
    processor = load_sentencepiece_processor(model)
    ids = list(range(len(processor)))
    widths = np.where(
        processor.is_byte(ids),
        1,
        [len(piece.encode()) for piece in processor.id_to_piece(ids)],
    )
    widths[processor.unk_id()] = 0
    return widths


def encode_with_offsets(
    docs: DataFrame,
    text_col: str = "text",
    model_path: str = SENTENCEPIECE_MODEL,
    decode: bool = False,
) -> DataFrame:
    """Add each text's token `ids` and their `offsets`, without truncation or BOS/EOS tokens.

    Token i spans the UTF-8 bytes from `offsets[i]` up to `offsets[i + 1]` of the text. When one
    character produces several tokens, as with byte fallback, the last spans the character and
    the others have empty spans. If `decode` is set, the decoded text is added as `decoded`.

    A null or empty text has no ids and the offsets [0]. Duplicate rows are preserved, and existing
    columns with the same names are overwritten. No shuffle is required.
    """
    model = read_vocabulary(model_path)
    normaliser = Normaliser.of(model)
    encoder_model = without_normaliser(model)
    widths = _compute_piece_widths(model)

    def create_encoder():
        encoder = load_sentencepiece_processor(encoder_model)
        decoder = load_sentencepiece_processor(model) if decode else None

        def encode_batch(texts: pa.Array) -> dict[str, object]:
            all_ids, all_offsets, decoded = [], [], []
            for normalised, alignment in map(normaliser.apply, encode_utf8(texts)):
                ids = encoder.encode(normalised)
                all_ids.append(np.fromiter(ids, np.int32, len(ids)))
                token_widths = widths.take(all_ids[-1])
                if not token_widths.all():
                    token_widths = [
                        len(piece.encode())
                        for piece in encoder.encode_as_pieces(normalised.decode())
                    ]
                all_offsets.append(alignment.take(lengths_to_offsets(token_widths)))
                decoded.append(decoder.decode(ids) if decode else None)
            return {
                "ids": to_int_list_array(all_ids),
                "offsets": to_int_list_array(all_offsets),
                "decoded": decoded,
            }

        return encode_batch

    schema = "ids array<int>, offsets array<int>" + (
        ", decoded string" if decode else ""
    )
    return with_computed_columns(docs, create_encoder, schema, sanitize_utf8(text_col))


def decode_pieces(
    df: DataFrame, ids_col: str = "ids", model_path: str = SENTENCEPIECE_MODEL
) -> DataFrame:
    """Decode token ids into `decoded`, which is null if the list is null or contains a null or out-of-range id."""
    model = read_vocabulary(model_path)

    def create_decoder():
        decoder = load_sentencepiece_processor(model)

        def decode(ids: list[int | None] | None) -> str | None:
            if (
                ids is None
                or None in ids
                or (ids and not 0 <= min(ids) <= max(ids) < len(decoder))
            ):
                return None
            return decoder.decode(ids)

        return lambda id_lists: {
            "decoded": [decode(ids) for ids in id_lists.to_pylist()]
        }

    return with_computed_columns(
        df, create_decoder, "decoded string", col(ids_col).cast("array<long>")
    )
