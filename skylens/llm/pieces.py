"""SentencePiece ids of whole texts and back, in one pass over each text.

At every position exactly one token can end the encoding of the text so far: the
one that byte-pair merging leaves as it is beside the last token of the text
before it. These back pointers are kept for a window only. As soon as the paths
from all positions that a later token can still follow meet in one boundary, the
ids before it are final and leave the window.

No piece spans the start of a word, so all paths meet there, and words that were
seen before needn't be encoded again. New words are taken together: their back pointers
are found position by position, each for all words at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from skylens.llm.learning import with_results

KEPT_WORDS = 800_000

#: Characters of text whose words are encoded together.
TOGETHER = 4_000_000

#: New words whose back pointers are held at once.
AT_ONCE = 100_000
_SPACE = "▁"
_UNIT = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")


class Pieces(dict):
    """Ids as little-endian 32-bit bytes for each word, from a model of the byte-pair kind with single-byte pieces."""

    def __init__(self, model: str):
        read = sentencepiece.SentencePieceProcessor(model_file=model)
        self.normalize = read.normalize
        self.ids, self.bytes, self.texts = {}, [0] * 256, []
        for i in range(read.get_piece_size()):
            piece = read.id_to_piece(i)
            if read.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif read.is_control(i) or read.is_unknown(i):
                self.texts.append(b"")
            else:
                self.ids[piece] = i
                self.texts.append(piece.replace(_SPACE, " ").encode())
        self.rank = {piece: -read.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        ends: dict[str, set[int]] = {}
        for piece in self.ids:
            ends.setdefault(piece[-1], set()).add(len(piece))
        self.sizes = {c: sorted(sizes, reverse=True) for c, sizes in ends.items()}
        if any(_SPACE in piece.lstrip(_SPACE) for piece in self.ids):
            raise ValueError("a piece of the model spans the start of a word")
        self.beside: dict[tuple[str, str], bool] = {}
        self.steps: dict[str, list[tuple[float, str, str]]] = {}
        self._number()

    def _number(self) -> None:
        """Numbers pieces and characters, so that the pieces ending at a position of many words are found at once.

        ``suffixes`` has for each length the ends of pieces: sorted keys, made of the place
        of the end without its first character and that character's number, and the number
        of the piece that equals the end, or 0.
        """
        characters = [c for c in self.ids if len(c) == 1]
        self.numbers = np.zeros(0x110000, np.int64)  # 0: written as single bytes
        self.numbers[list(map(ord, characters))] = np.arange(1, len(characters) + 1)
        self.names = ["", *(piece for piece in self.ids if all(c in self.ids for c in piece))]
        self.ids_of = np.array([0, *map(self.ids.__getitem__, self.names[1:])], "<i4")
        self.sizes_of = np.array(list(map(len, self.names)))
        known = re.escape("".join(characters))
        self.alone, self.runs = re.compile(f"[^{known}]").search, re.compile(f"[{known}]+|[^{known}]").findall
        self.base, self.suffixes = len(characters) + 1, []
        left, place = np.arange(1, len(self.names)), np.zeros(len(self.names) - 1, np.int64)
        for size in range(1, self.longest + 1):
            first = self.numbers[[ord(self.names[i][-size]) for i in left]]
            keys, place = np.unique(place * self.base + first, return_inverse=True)
            equal, whole = np.zeros(len(keys), np.int64), self.sizes_of[left] == size
            equal[place[whole]] = left[whole]
            self.suffixes.append((keys, equal))
            left, place = left[~whole], place[~whole]
        self.pairs, self.staying = np.array([-1]), np.array([False])  # ``beside`` by numbers, sorted

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """How a piece comes about by merging the best pair again and again.

        For each merge, and for the end, its rank and the first and last part before it.
        Empty if merging doesn't lead to the whole piece.
        """
        if piece not in self.steps:
            parts, steps = list(piece), []
            while parts:
                ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
                best = min(ranks, default=np.inf)
                steps.append((best, parts[0], parts[-1]))
                if best == np.inf:
                    break
                at = ranks.index(best)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.steps[piece] = steps if len(parts) == 1 else []
        return self.steps[piece]

    def _apart(self, before: str, piece: str) -> bool:
        """Whether no merge across their border comes first while both pieces are merged side by side."""
        left, right = self._merges(before), self._merges(piece)
        if not (left and right):
            return bool(right) and not before
        i = j = 0
        while True:
            (own, _, end), (other, begin, _) = left[i], right[j]
            across = self.rank.get(end + begin, np.inf)
            if across < own and across <= other:
                return False
            if own == other == np.inf:
                return True
            if own <= other:
                i += 1
            else:
                j += 1

    def _stays(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` as it is after ``before`` (or at the start, if that is empty)."""
        pair = (before, piece)
        if pair not in self.beside:
            if len(self.beside) >= KEPT_WORDS:
                self.beside.clear()
            self.beside[pair] = self._apart(before, piece)
        return self.beside[pair]

    def _all_stay(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``_stays`` for many pairs of numbered pieces; 0 before a piece is the start."""
        pairs = before * len(self.names) + piece
        at = np.searchsorted(self.pairs, pairs)
        new = np.unique(pairs[self.pairs[at.clip(max=len(self.pairs) - 1)] != pairs])
        if len(new):
            both = [(self.names[a], self.names[b]) for a, b in zip(*map(np.ndarray.tolist, np.divmod(new, len(self.names))), strict=True)]
            to = np.searchsorted(self.pairs, new)
            self.pairs = np.insert(self.pairs, to, new)
            self.staying = np.insert(self.staying, to, [self._apart(a, b) for a, b in both])
            at = np.searchsorted(self.pairs, pairs)
        return self.staying[at]

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """The ids of a text given character by character; holds a few times the longest piece."""
        text, last = "", [""]  # last[i]: the token that ends at text[:i]
        ids, beside = self.ids, self.beside
        for c in characters:
            if c not in ids:  # its bytes stand alone, so all paths end before it
                yield from self._path(text, last, len(text))
                yield from (self.bytes[b] for b in c.encode())
                text, last = "", [""]
                continue
            text += c
            n = len(text)
            for size in self.sizes[c]:
                if size <= n and (piece := text[n - size :]) in ids:
                    before = last[n - size]
                    stays = beside.get((before, piece))
                    if self._stays(before, piece) if stays is None else stays:
                        last.append(piece)
                        break
            if n >= 4 * self.longest:
                alive = set(range(n - self.longest + 1, n + 1))
                while len(alive) > 1:
                    at = max(alive)
                    alive.remove(at)
                    alive.add(at - len(last[at]) if at else 0)
                common = alive.pop()
                if common > 0 and last[common]:
                    yield from self._path(text, last, common - len(last[common]))
                    start = common - len(last[common])  # the last final token still tells what may follow it
                    if start:
                        text, last = text[start:], [last[start], *last[start + 1 :]]
        yield from self._path(text, last, len(text))

    def _path(self, text: str, last: list[str], end: int) -> list[int]:
        out = []
        while end > 0:
            out.append(self.ids[last[end]])
            end -= len(last[end])
        return out[::-1]

    def learn(self, words: Iterable[str]) -> None:
        """Encodes words that weren't seen before together; characters without a piece part them, very long runs come as streams."""
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(self.pairs) >= KEPT_WORDS:
            self.pairs, self.staying = self.pairs[:1], self.staying[:1]
        parted, runs = {}, set()
        for word in set(words):
            if word not in self:
                if self.alone(word):
                    parted[word] = self.runs(word)
                    runs.update(parted[word])
                else:
                    runs.add(word)
        together = [run for run in runs if len(run) <= 4 * self.longest and run[0] in self.ids and run not in self]
        together.sort(key=len, reverse=True)
        for i in range(0, len(together), AT_ONCE):
            self._learn(together[i : i + AT_ONCE])
        self.update([(word, b"".join(map(self.__getitem__, own))) for word, own in parted.items()])

    def _learn(self, words: list[str]) -> None:
        """Encodes words that are given longest first."""
        sizes = np.array(list(map(len, words)))
        text = self.numbers[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        start, most = np.cumsum(sizes) - sizes, sizes[0]
        last = np.zeros((most + 1, len(words)), np.int64)  # last[i]: the piece that ends after i characters
        for n in range(1, most + 1):
            word = np.arange(np.searchsorted(-sizes, -n, "right"))
            place, ending = np.zeros(len(word), np.int64), []
            for size, (keys, equal) in enumerate(self.suffixes[:n], 1):
                key = place * self.base + text[start[word] + n - size]
                place = np.searchsorted(keys, key).clip(max=len(keys) - 1)
                found = keys[place] == key
                word, place = word[found], place[found]
                whole = equal[place] > 0
                ending.append((word[whole], equal[place[whole]], last[n - size, word[whole]]))
            pieces, before = (np.concatenate([e[k] for e in ending[1:]] or [word[:0]]) for k in (1, 2))
            stay = np.split(self._all_stay(before, pieces), np.cumsum([len(e[0]) for e in ending[1:]])[:-1])
            last[n, ending[0][0]] = ending[0][1]  # one character, unless a longer piece stays
            for (word, piece, _), kept in zip(ending[1:], stay, strict=False):
                last[n, word[kept]] = piece[kept]
        ids, counts, end, word = np.zeros((len(words), most), "<i4"), np.zeros(len(words), np.int64), sizes.copy(), np.arange(len(words))
        while len(word):
            piece = last[end[word], word]
            counts[word] += 1
            ids[word, most - counts[word]] = self.ids_of[piece]
            end[word] -= self.sizes_of[piece]
            word = word[end[word] > 0]
        data, stop = ids.tobytes(), 4 * most * np.arange(1, len(words) + 1)
        self.update((w, data[a:b]) for w, a, b in zip(words, (stop - 4 * counts).tolist(), stop.tolist(), strict=True))

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.fromiter(self.stream(word), "<i4").tobytes()
        return ids

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text; an empty one has none."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(_UNIT.findall(self.normalize(text)) if text else [])
            size += len(text)
            if size >= TOGETHER:
                yield from self._joined(waiting)
                waiting, size = [], 0
        yield from self._joined(waiting)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.learn(chain.from_iterable(texts))
        for words in texts:
            yield b"".join(map(self.__getitem__, words))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids without the space that encoding puts before a text."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(1)
def pieces(model: str | None = None) -> Pieces:
    """The encoder for a model file, by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return Pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


class _Encoded:
    def __init__(self, model: str | None):
        self.model = model

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        own = pieces(self.model)
        texts = [t.as_py() or "" for t in column]
        ids = [np.frombuffer(i, "<i4") for i in own.encode(texts)]
        same = [own.decode(i.tolist()) == t for i, t in zip(ids, texts, strict=True)]
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32))), pa.array(np.diff(ends)), pa.array(same, pa.bool_())]


def with_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with piece_ids, n_pieces and restored.

    ``restored`` says whether the decoded ids give the text back. They don't where
    the model's normalization changes it, such as a written U+2581, which means a
    space. A null or empty text has no ids. Columns of these names are replaced.
    """
    return with_results(docs, _Encoded(model), "piece_ids array<int>, n_pieces int, restored boolean")
