"""Loaders for public tokenizer files, which are read on the driver and shipped to executors with the tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import sentencepiece
import tiktoken

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

# Splits text into pre-tokens, which byte-level BPE encodes independently. Long whitespace runs are consumed
# in blocks, which prevents a stack overflow in the regex engine without changing any match.
PRE_TOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:(?>\s{256})(?=\s\s))*\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against the `TOKENIZER_DIR` environment variable."""
    return (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    ).read_bytes()


def load_sentencepiece_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """Load a tokenizer from a serialized SentencePiece model."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def load_byte_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a byte-level BPE rank file into a mapping from token to ID."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }


def make_byte_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Return a function that encodes text of any length as token IDs, without special tokens."""
    return tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
