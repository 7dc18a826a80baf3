"""Byte-level BPE: texts to token ids, and ids back to bytes.

The vocabulary file lists byte strings with their ranks. ``model_from_ranks``
writes it out as a sentencepiece BPE model: every byte becomes one character,
a piece's score is its negative rank, and normalisation is the identity, so
merging the best-scored pair first is the same as merging by lowest rank. Each
match of the split pattern is encoded on its own, and ids are decoded by the
inverse of the byte mapping.

A null text counts as empty and has no ids. Null ids decode to null.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: How texts are cut into pre-tokens before merging: letters, contractions, digits, other
#: signs, white space. The vocabulary's publisher lists contractions first; no match can
#: start with both a quote and a letter or space, so the cuts are the same, found sooner.
SPLIT_PATTERN = (r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Byte b is written as the character with code point FIRST_CHAR + b.
FIRST_CHAR = 256

#: Stands between pre-tokens that are encoded together. UTF-8 never holds this byte.
BETWEEN = b"\xff"

#: Pre-tokens encoded in one call, and those whose ids a worker remembers (about 200 bytes
#: each) before it starts afresh.
ENCODED_TOGETHER = 500
MAX_REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank)
                for piece, rank in (line.split() for line in lines if line.strip())}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _as_chars(data: bytes) -> str:
    return (np.frombuffer(data, np.uint8) + np.uint16(FIRST_CHAR)).astype("<u2").tobytes().decode("utf-16-le")


def model_from_ranks(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    if BETWEEN not in ranks or any(BETWEEN in piece for piece in ranks if piece != BETWEEN):
        raise ValueError("byte FF must be a piece of its own and part of no other")
    model = model_pb2.ModelProto()
    for piece in sorted(ranks, key=ranks.get):
        model.pieces.add(piece=_as_chars(piece), score=-float(ranks[piece]))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


def _pieces(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The byte string of each id."""
    return [bytes(ord(c) - FIRST_CHAR for c in processor.id_to_piece(i))
            for i in range(processor.get_piece_size() - 1)]


@cache
def newer_characters() -> frozenset[str]:
    """Letters and digits that ``regex`` knows and tiktoken doesn't.

    The two follow different versions of Unicode. For tiktoken these are other signs.
    """
    kinds = r"[\p{L}\p{N}]"
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    probe = tiktoken.Encoding("kinds", pat_str=kinds, special_tokens={},
                              mergeable_ranks={bytes([b]): b for b in range(256)})
    return frozenset(regex.findall(kinds, every)).difference(probe.decode(probe.encode_ordinary(every)))


class Encoder:
    """Encodes with one model, remembering the ids of pre-tokens.

    The characters in ``signs`` count as neither letters nor digits.
    """

    def __init__(self, model: bytes, signs: frozenset[str], pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pattern, self.signs = regex.compile(pattern), signs
        self.plain = dict.fromkeys(map(ord, signs), "!")
        self.whole = {piece: i for i, piece in enumerate(_pieces(self.processor))}
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        if text.isascii() or self.signs.isdisjoint(text):
            return self.pattern.findall(text)
        return [text[slice(*found.span())] for found in self.pattern.finditer(text.translate(self.plain))]

    def _learn(self, tokens: list[str]) -> None:
        """Remembers the ids of pre-tokens, as the bytes of 32-bit integers."""
        merged = []
        for token in tokens:
            piece = self.whole.get(token.encode())
            if piece is None:
                merged.append(token)
            else:
                self.known[token] = np.int32(piece).tobytes()
        for start in range(0, len(merged), ENCODED_TOGETHER):
            some = merged[start:start + ENCODED_TOGETHER]
            data = BETWEEN.join([token.encode() for token in some])
            ids = np.array(self.processor.encode(_as_chars(data)), np.int32)
            ends = np.append(np.flatnonzero(ids == self.whole[BETWEEN]), len(ids)) * 4
            ids, begin = ids.tobytes(), 0
            for token, end in zip(some, ends.tolist(), strict=True):
                self.known[token] = ids[begin:end]
                begin = end + 4

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as the bytes of 32-bit integers."""
        tokens = self.split(text or "")
        new = set(tokens).difference(self.known)
        if len(self.known) + len(new) > MAX_REMEMBERED:
            self.known.clear()
            new = set(tokens)
        self._learn(list(new))
        return b"".join(map(self.known.__getitem__, tokens))


def token_ids(spark: SparkSession, text: Column, model: bytes) -> Column:
    """The token ids of each text, as ``array<int>``.

    Declared as not repeatable: else Spark would encode again for each function of the ids.
    """
    shared = spark.sparkContext.broadcast((model, newer_characters()))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*shared.value)  # kept for one task only, as workers live on
        for texts in batches:
            ids, ends = bytearray(), [0]
            for text in texts:
                ids += encoder.encode(text.as_py())
                ends.append(len(ids) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(ids, np.int32))

    return encode.asNondeterministic()(text)


def text_bytes(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The bytes that token ids stand for, as ``binary``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = _pieces(sentencepiece.SentencePieceProcessor(model_proto=shared.value)).__getitem__
        for rows in batches:
            yield pa.array([b"".join(map(piece, row.values.to_numpy().tolist())) if row.is_valid else None
                            for row in rows], pa.binary())

    return decode(ids)
