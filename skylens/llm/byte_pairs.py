"""Byte-pair token ids of whole texts, several times faster than encoding each text anew."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

KEPT_WORDS = 400_000


class _InOnePiece(Exception):
    """White space meets white space, so the text can't be cut at its spaces."""


class BytePairs(dict):
    """Token ids as little-endian 32-bit bytes; remembers the ids of up to ``KEPT_WORDS`` words.

    A space before a letter, digit or sign always begins a token, so the words
    between single spaces can be encoded one by one.
    """

    def __init__(self, ranks: str):
        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})

    def _ids(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _InOnePiece
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._ids(first) + b"".join(map(self.__getitem__, rest))
            except _InOnePiece:
                pass
        return self._ids(text)


@lru_cache(1)
def byte_pairs(ranks: str | None = None) -> BytePairs:
    """The encoder for a file of ranks, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    return BytePairs(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
