"""Tests for encoding with offsets, using the sentencepiece library as the reference."""

import hashlib
from random import Random

import pandas as pd
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from askloom.llm.jobs import piece_digests
from askloom.llm.normaliser import Normaliser
from askloom.llm.pieces import decode_pieces, encode_with_offsets
from askloom.llm.vocabularies import (
    SENTENCEPIECE_MODEL,
    load_sentencepiece_processor,
    read_vocabulary,
)
from tests.llm.support import EDGE_CASE_TEXTS, by_id, numbered, generate_text
from tests.support import assert_same_rows, frame

MODEL = read_vocabulary(SENTENCEPIECE_MODEL)


def append_proto_field(model, field_number, message):
    """Append an embedded message to a serialized model; protobuf merges it with the field's existing contents."""
    size, prefix = len(message), b""
    while size >= 0x80:
        prefix = prefix + bytes([size & 0x7F | 0x80])
        size = size >> 7
    return model + bytes([field_number << 3 | 2]) + prefix + bytes([size]) + message


def model_with_normaliser(rule_name, **options):
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
        **options,
    }
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name, **options
    ).serialized_normalizer_spec()
    return append_proto_field(MODEL, 3, spec)


USER_PIECE = "ＡＢ".encode()
MODELS = {
    "identity": MODEL,
    "nfkc": model_with_normaliser("nmt_nfkc"),
    "case_folding": model_with_normaliser(
        "nfkc_cf", remove_extra_whitespaces=False, add_dummy_prefix=False
    ),
    "user_piece": append_proto_field(
        model_with_normaliser("nmt_nfkc"),
        1,
        b"\x0a" + bytes([len(USER_PIECE)]) + USER_PIECE + b"\x18\x04",
    ),
}
NORMALISERS = {
    name: (Normaliser.of(model), load_sentencepiece_processor(model))
    for name, model in MODELS.items()
}


@pytest.mark.parametrize("name", MODELS)
@given(st.text(st.sampled_from("aAe  \n\t　̣́ＡＢﬁ㍿½ｶﾞ´각▁🙂"), max_size=20))
@settings(max_examples=400, deadline=None, derandomize=True)
def test_normalised_text_and_offsets_match_sentencepiece(name, text):
    normaliser, processor = NORMALISERS[name]
    normalised, offsets = normaliser.apply(text.encode())
    expected, expected_offsets = processor.normalize(text.encode(), with_offsets=True)
    assert normalised == expected
    assert not normalised or offsets.tolist() == list(expected_offsets)


@pytest.mark.parametrize("name", MODELS)
def test_ids_and_decoded_texts_match_sentencepiece(spark, tmp_path, name):
    (tmp_path / "own.model").write_bytes(MODELS[name])
    texts = [
        *EDGE_CASE_TEXTS,
        "ＡＢＣ \x01 ㍿",
        generate_text(Random(0), 170_000, "hill"),
    ]
    processor = NORMALISERS[name][1]
    for row in by_id(
        encode_with_offsets(
            numbered(spark, texts), model_path=f"{tmp_path}/own.model", decode=True
        )
    ):
        assert row["ids"] == processor.encode(row["text"] or "")
        assert row["decoded"] == processor.decode(row["ids"])
        assert len(row["offsets"]) == len(row["ids"]) + 1 and row["offsets"] == sorted(
            row["offsets"]
        )


def test_offsets_index_into_original_text(spark, tmp_path):
    (tmp_path / "own.model").write_bytes(MODELS["nfkc"])
    text = "  ﬁne   ＣＡＴ𠮷 "
    (row,) = by_id(
        encode_with_offsets(numbered(spark, [text]), model_path=f"{tmp_path}/own.model")
    )
    spans = [
        text.encode()[start:stop].decode()
        for start, stop in zip(row["offsets"], row["offsets"][1:])
    ]
    assert NORMALISERS["nfkc"][1].id_to_piece(row["ids"][:3]) == ["▁fine", "▁C", "AT"]
    assert spans == ["ﬁne", "   Ｃ", "ＡＴ", "", "", "", "𠮷"]


def test_decoding_round_trips_text_and_returns_null_for_invalid_ids(spark):
    docs = frame(spark, [("It's  here 🙂\n", "clash")] * 2, "text string, ids string")
    assert_same_rows(
        decode_pieces(encode_with_offsets(docs)).select("decoded"), docs.select("text")
    )
    ids_df = frame(
        spark, [(None,), ([],), ([5, None],), ([32_000],), ([-1],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(ids_df).collect()] == [
        None,
        "",
        None,
        None,
        None,
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    (row,) = (
        encode_with_offsets(spark.sql("SELECT string(X'61FF') AS text"), decode=True)
        .select("decoded")
        .collect()
    )
    assert row.decoded == "a�"


def test_sample_document_digests_match_sentencepiece(spark, sample_dir):
    processor = NORMALISERS["identity"][1]
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(processor.decode(ids)),
            len(text.encode()),
        )
        for doc_id, text, ids in zip(
            docs.doc_id, docs.text, processor.encode(docs.text.tolist())
        )
    ]
    assert_same_rows(piece_digests(spark, sample_dir), expected)
