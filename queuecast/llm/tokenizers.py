"""Tokenizer files as two things: a function from texts to token ids, and the bytes of every token."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tiktoken

MARKER = "▁"
#: How byte-level BPE splits a text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Tokenizer:
    encode: Callable[[list[str]], list[list[int]]]  # special tokens in a text are plain text
    raw: pa.Array  # bytes by token id
    adds_space: bool  # whether encoding puts a space before the text


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


def _byte_level(source: bytes) -> Tokenizer:
    described = json.loads(source)
    letters, special = _byte_letters(), {t["content"] for t in described["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
    made = [ranks[bytes(letters[c] for c in left + right)] for left, right in merges]
    if made != sorted(made):
        raise ValueError("ids do not follow the order of merges, so they cannot serve as ranks")
    coder = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    raw = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        raw[i] = token
    return Tokenizer(lambda texts: [coder.encode_ordinary(t) for t in texts], pa.array(raw, pa.binary()), False)


def _sentence_pieces(source: bytes) -> Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=source)
    names = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    raw = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in names]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pa.array(raw, pa.binary()), True)


@lru_cache(maxsize=4)
def load_tokenizer(source: bytes) -> Tokenizer:
    """The tokenizer in a file's content: byte-level BPE if it is JSON, else a SentencePiece model."""
    return _byte_level(source) if source.lstrip()[:1] == b"{" else _sentence_pieces(source)
