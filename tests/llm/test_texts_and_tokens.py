import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from skylens.llm import packing, pieces, texts
from skylens.llm.byte_pairs import byte_pairs

ODD = ["", " ", "a  b", "\n\n x", "don't <|endoftext|> stop ", "Grüße 日本語 🙂", "a" * 700, "x\t y \r\n", "\x00", "internationalization" * 30]


def mixed(n):
    rng = random.Random(3)
    return ["".join(rng.choice("abcdeth   .,\n0é日") for _ in range(rng.randint(1, 400))) for _ in range(n)]


def test_words_equal_a_regular_expression():
    column = [*ODD, None, *mixed(50)]
    seen = {}
    for part in texts.slices(pa.array(column)):
        w = texts.words(part)
        for i in range(len(part)):
            own = slice(w.bounds[i], w.bounds[i + 1])
            found = [part.data[a:b].tobytes() for a, b in zip(w.start[own], w.end[own], strict=True)]
            assert found == re.findall(rb"[^\x20\x09-\x0D]+", (column[part.first + i] or "").encode())
            assert all(seen.setdefault(word, h) == h for word, h in zip(found, w.hash[own].tolist(), strict=True))
    assert len(set(seen.values())) == len(seen)


def test_token_ids_equal_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in [*ODD, *mixed(200)]:
        assert np.frombuffer(byte_pairs().encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_piece_ids_equal_the_library_and_decode():
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own = pieces.pieces()
    texts = [*ODD, *mixed(200)]
    for text, found in zip(texts, own.encode(texts), strict=True):
        ids = np.frombuffer(found, "<i4").tolist()
        assert ids == library.encode(text)
        assert own.decode(ids) == text


def test_words_learned_in_order_equal_streamed_ones():
    """Made-up words with long common starts, so that most back pointers are taken over."""
    rng = random.Random(9)
    words = {"▁" + "".join(rng.choice(["th", "e", "ing", "ß", "un", "日"]) for _ in range(rng.randint(1, 9))) for _ in range(3000)}
    own = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own.learn(words)
    assert all(own[w] == np.fromiter(own.stream(w), "<i4").tobytes() for w in words)


def test_only_lone_characters_and_very_long_words_come_as_streams(monkeypatch):
    """Made-up words around a character that no piece has."""
    own = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lone = next(c for c in map(chr, range(0x2600, 0x2700)) if c not in own.ids)
    words = [f"▁th{lone}ing", f"▁un{lone}{lone}", f"{lone}", "▁internationalization", "▁" + "ing" * 40]
    expected = {w: np.fromiter(own.stream(w), "<i4").tobytes() for w in words}
    streamed, stream = [], own.stream
    monkeypatch.setattr(own, "stream", lambda text: streamed.append(text) or stream(text))
    own.learn(words)
    assert {w: own[w] for w in words} == expected
    assert sorted(streamed) == sorted([lone, words[-1]])


@pytest.mark.parametrize("score", ["residual", "dot"])
@pytest.mark.parametrize("limits", [{}, {"max_documents": 3, "max_attention": 60_000}])
def test_best_fit_keeps_every_limit(score, limits):
    counts = Counter(np.random.default_rng(0).integers(1, 200, 2000).tolist())
    sequences, placed = defaultdict(list), Counter()
    for length, first, last, sequence, each, offset in packing.best_fit(counts, 400, score=score, **limits):
        for r in range(last - first + 1):
            sequences[sequence + r // each].append((offset + r % each * length, length))
            placed[length] += 1
    assert placed == counts
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 400
        assert len(own) <= limits.get("max_documents", 400)
        assert sum(n * n for _, n in own) <= limits.get("max_attention", 160_000)
    if not limits and score == "residual":
        assert len(sequences) <= 1.01 * sum(k * n for k, n in counts.items()) / 400 + 1


def test_packed_pieces_restore_documents(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, max_tokens=64).toPandas()
    expected = {i: np.frombuffer(byte_pairs().encode(t or ""), "<u4").tolist() + [2] for i, t, *_ in odd_docs.where("doc_id is not null").collect()}
    for doc_id, own in rows.dropna(subset="doc_id").groupby("doc_id"):
        own = own.sort_values("piece")
        ids = expected[doc_id]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() == len(ids)
        assert (own["length"].iloc[1:] == 64).all()
        assert own["ids_crc32"].tolist() == [zlib.crc32(struct.pack(f"<{n}I", *ids[a : a + n])) for a, n in zip(own["start"], own["length"], strict=True)]
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert ordered.groupby("sequence_id")["length"].sum().max() <= 64
    assert packing.pack_documents(no_docs).count() == 0


def test_piece_columns_replace_equal_names(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in pieces.with_pieces(odd_docs).collect()}
    assert rows[3]["n_pieces"] == 0 and rows[3]["restored"] and rows[5]["restored"]
    assert rows[1]["piece_ids"] == rows[2]["piece_ids"] and rows[1]["score"] == 0.5
    assert pieces.with_pieces(no_docs).count() == 0


def test_documents_and_attention_count_in_the_choice_of_sequences():
    # By tokens alone the short piece would join the two of 465, which leave the least room.
    places = {length: sequence for length, _, _, sequence, _, _ in packing.best_fit({898: 1, 465: 2, 4: 1}, 1024)}
    assert places[4] == places[898] != places[465]
