"""Token counts, packing and piece encoding against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import os
import time
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from mention_signals.llm import packing, piece_encoding, token_counts
from mention_signals.llm.jobs import PIECES, WORD_BPE, tokenizer_file

#: Made-up texts with unusual white space, letters, signs and special strings.
TEXTS = [
    None, "", " ", "  \n\n \t", "Hello  world\n the\tcat ", "it's don't we'll 'll''s ''", "a  b   c    d" + " " * 40 + "e",
    "a<|endoftext|>b <|STARTOFTEXT|> X<|endoftext|>", "ΑΣ ΟΔΟΣ Σ", "İstanbul é Å ﬁ ½ ²3", "日本語 テスト 한국어",
    "́abc à́", "🙂👍🏽 ok!!", "a\u0000b", "Ǆ Ⅷ ŉ", "a\tb\r\n();\r\n", "<s> </s> <0x0A> x",
    "a" * 300, "word " * 9000, "tiếng Việt, “quoted”. «oui»,", "1234567 0.5", "x y z\x1cq\x85r",
]


@pytest.fixture(scope="module")
def word_bpe_path():
    return tokenizer_file(WORD_BPE)


@pytest.fixture
def docs(spark):
    rows = [(i, t, -1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], -1), (None, "no id", -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(3)


def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(docs, word_bpe_path):
    ids = library_ids(word_bpe_path)
    rows = token_counts.count_tokens(docs, word_bpe_path).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        assert (row.n_bytes, row.n_tokens) == (len((text or "").encode()), len(ids(text)))
        assert row.over_limit == (row.n_tokens > 2048)


def test_ids_survive_forgetting_words(word_bpe_path, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 12)
    encoder, ids = packing.TokenIds(packing.word_bpe(word_bpe_path)), library_ids(word_bpe_path)
    for text in TEXTS + TEXTS[::-1] + ["the cat's cat sat", "sat the cat's", "new words, the cat's"]:
        found, lengths = encoder.encode([text and text.encode(), b"the cat's", None])
        assert found.tolist() == ids(text) + ids("the cat's") and lengths[0] == len(ids(text))
        assert len(encoder.words) < 9100


def test_counts_survive_forgetting_words(word_bpe_path, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 3)
    counter = token_counts.TokenCounter(token_counts.word_bpe(word_bpe_path))
    ids = library_ids(word_bpe_path)
    for text in TEXTS:
        assert counter.count([text and text.encode()]).tolist() == [len(ids(text))]


def test_pieces_hold_every_token_once_without_padding(docs, word_bpe_path):
    ids = library_ids(word_bpe_path)
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), word_bpe_path, window=1024).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        assert len(row.token_ids) == row.length > 0
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for key, own in pieces.items():
        whole = [*ids("no id" if key is None else TEXTS[key]), 2]
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert [i for r in own for i in r.token_ids] == whole
        assert {r.doc_tokens for r in own} == {len(whole)}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0
    assert len(pieces) == len(TEXTS) + 1


def test_fullest_window_equals_trying_every_multiset():
    random = np.random.default_rng(3)
    for _ in range(60):
        counts = packing.Counter(random.integers(1, 40, 6).tolist())
        capacity = int(random.integers(1, 90))
        chosen = packing.fullest(sorted(counts), counts, capacity)
        best = max(total for copies in product(*(range(n + 1) for n in counts.values()))
                   if (total := sum(c * length for c, length in zip(copies, counts))) <= capacity)
        assert sum(chosen) == best
        assert not packing.Counter(chosen) - counts


def test_piece_ids_equal_the_library_and_decode_again(docs):
    path = tokenizer_file(PIECES)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_encoding.encode_pieces(docs, path)
    for row in piece_encoding.decode_pieces(encoded, path).collect():
        text = ("no id" if row.doc_id is None else TEXTS[row.doc_id]) or ""
        assert row.piece_ids == model.encode(text)
        assert row.n_pieces == len(row.piece_ids)
        assert row.decoded == text


def test_round_trips_fail_only_for_the_letter_that_means_space(spark):
    rows = [(1, "plain text"), (2, "a▁b"), (3, None)]
    checked = piece_encoding.encode_and_check(
        spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file(PIECES)).collect()
    assert {r.doc_id: r.round_trip for r in checked} == {1: True, 2: False, 3: True}


def test_real_texts_encode_like_the_library(spark, sf_small):
    path = tokenizer_file(PIECES)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in piece_encoding.encode_pieces(docs, path).collect():
        assert row.piece_ids == model.encode(texts[row.doc_id])


def test_empty_tables(spark, word_bpe_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, word_bpe_path).count() == 0
    assert packing.pack_documents(none, word_bpe_path).count() == 0
    assert piece_encoding.encode_pieces(none, tokenizer_file(PIECES)).count() == 0


def test_long_runs_of_spaces_merge_as_in_the_library():
    path = tokenizer_file(PIECES)
    encoder, library = piece_encoding.PieceEncoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for n in (3, 17, 100, 4001):
        text = "a" + " " * n + "b"
        assert encoder.merge("\u2581" + text.replace(" ", "\u2581")) == library.encode(text, out_type=str)
    start = time.process_time()
    encoder.merge("\u2581" * 1_000_000)
    assert time.process_time() - start < 60
