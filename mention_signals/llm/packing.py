"""Packing tokenized documents into fixed windows with next to no padding."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.llm.word_bpe import END_OF_WORD, LAST_LATIN, WordBpe, word_bpe
from mention_signals.llm.words import REMEMBERED_WORDS, Ragged, WordIndex, split_words

beyond_latin = regex.compile(f"[^\0-{LAST_LATIN}]").search
#: Tokens packed together; bounds a task's memory and leaves under one window in a hundred cut.
BLOCK_TOKENS = 2_000_000


class TokenIds:
    """Token ids of texts, remembering those of the words seen before."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        vocabulary = bpe.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(END_OF_WORD)]] = True
        self.words, self.pieces = WordIndex(), WordIndex()
        self.uses = np.empty(0, np.int64)  # of each word
        self.rows = np.empty(0, np.int64)  # of each word in word_pieces
        self.word_pieces, self.piece_ids = Ragged(np.int32), Ragged(np.int32)

    def forget_rare_words(self) -> None:
        """Keep only words seen more than once; half of what fits, and the most used, at most."""
        kept = np.flatnonzero(self.uses > 1)
        kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[:REMEMBERED_WORDS // 2]])
        rows = self.rows[kept]
        lengths = self.word_pieces.lengths(rows)
        pieces, codes = np.unique(self.word_pieces.take(rows), return_inverse=True)
        ids, id_lengths = self.piece_ids.take(pieces), self.piece_ids.lengths(pieces)
        self.words, self.pieces = self.words.only(kept), self.pieces.only(pieces)
        # Words that recur have to earn their place again.
        self.uses, self.rows = np.ones(len(kept), np.int64), np.arange(len(kept))
        self.word_pieces, self.piece_ids = Ragged(np.int32), Ragged(np.int32)
        self.word_pieces.extend(codes, lengths)
        self.piece_ids.extend(ids, id_lengths)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.bpe.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Common ones are cut into pieces first, and only new pieces encoded."""
        unusual = "<|" in (text := "\n".join(words)) or beyond_latin(text)
        rare = np.fromiter((bool(unusual) and ("<|" in w or max(w) > LAST_LATIN) for w in words), bool, len(words))
        order = np.argsort(rare, kind="stable")
        self.rows = np.append(self.rows, len(self.rows) + np.argsort(order))
        common = [words[i] for i in order[:len(words) - rare.sum()]] if unusual else words
        known = len(self.pieces)
        if common:
            found = pa.array(self.bpe.pieces_of_lines("\n".join(common).lower() + "\n"), pa.large_string()).dictionary_encode()
            codes, ends = found.indices.to_numpy(), pc.index(found.dictionary, "\n").as_py()
            inner = codes != ends
            numbers = np.fromiter((0 if piece == "\n" else self.pieces[piece] for piece in found.dictionary.to_pylist()),
                                  np.int32, len(found.dictionary))
            self.word_pieces.extend(numbers[codes[inner]], np.diff(np.flatnonzero(~inner), prepend=-1) - 1)
        if len(self.pieces) > known:
            ids = self._ids(" ".join(self.pieces.since(known)))
            self.piece_ids.extend(ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        for i in order[len(common):]:
            ids = self._ids(words[i])
            self.word_pieces.extend(np.array([self.pieces["\n" + words[i]]]), np.array([1]))
            self.piece_ids.extend(ids, np.array([len(ids)]))

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's number of ids."""
        if len(self.words) > REMEMBERED_WORDS:
            self.forget_rare_words()
        known = len(self.words)
        found, codes, words = split_words([self.bpe.lower(t) for t in texts])
        codes = self.words.codes([found.cast(pa.large_binary()).to_pylist()])[0][codes]
        if len(self.words) > known:
            self._learn(b"\n".join(self.words.since(known)).decode().split("\n"))
        self.uses = np.bincount(codes, minlength=len(self.words)) + np.pad(self.uses, (0, len(self.words) - known))
        codes = self.rows[codes]
        pieces = self.word_pieces.take(codes)
        ids = self.piece_ids.take(pieces)
        ends = lambda lengths, counts: np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        piece_ends = ends(self.word_pieces.lengths(codes), words)
        id_ends = np.concatenate([[0], np.cumsum(self.piece_ids.lengths(pieces))])[piece_ends]
        return ids, np.diff(id_ends, prepend=0)


@cache
def token_ids(path: str) -> TokenIds:
    """This Python process's encoder for the tokenizer at `path`; it outlives a task."""
    return TokenIds(word_bpe(path))


def fullest(lengths: list[int], counts: Counter, capacity: int) -> list[int]:
    """The multiset of available lengths whose sum comes closest to `capacity` from below.

    Subset sums are the set bits of one integer. Adding a copy of a length shifts them; the
    sums before each addition are kept, so the chosen copies are found by walking back.
    `lengths` are sorted; larger ones are tried first. The search ends once the sum is exact.
    """
    sums, full, steps = 1, 1 << capacity, []
    within = (full << 1) - 1
    for length in reversed(lengths):
        if length > capacity:
            continue
        for _ in range(min(counts[length], capacity // length)):
            grown = sums | (sums << length & within)
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
            if sums & full:
                break
        if sums & full:
            break
    left, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def windows(lengths: list[int], size: int) -> Iterator[list[int]]:
    """Pack lengths of at most `size` into windows, each with the least slack possible.

    Every window starts with the longest length left, and the best multiset of the others
    fills the rest of it.
    """
    counts = Counter(lengths)
    left = sorted(counts)
    while left:
        first = left[-1]

        def take(length: int) -> None:
            counts[length] -= 1
            if not counts[length]:
                del counts[length]
                left.remove(length)

        take(first)
        rest = fullest(left, counts, size - first) if first < size else []
        for length in rest:
            take(length)
        yield [first, *rest]


def place(lengths: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    Whole windows are cut off long documents; what remains of each document stays in one
    piece where it can. A window that no multiset fills exactly is cut into sequences whose
    lengths are powers of two, which need no padding.
    """
    pieces, waiting, sequence = [], {}, 0
    for document, length in enumerate(lengths.tolist()):
        for start in range(0, length - size + 1, size):
            pieces.append((document, start, size, sequence, 0))
            sequence += 1
        if length % size:
            waiting.setdefault(length % size, []).append((document, length - length % size))
    for window in windows([n for n, same in waiting.items() for _ in same], size):
        total = sum(window)
        room = 1 << total.bit_length() - 1
        offset = 0
        for length in window:
            document, start = waiting[length].pop()
            while length:
                part = min(length, room - offset)
                pieces.append((document, start, part, sequence, offset))
                start, length, offset, total = start + part, length - part, offset + part, total - part
                if offset == room:
                    sequence, offset = sequence + 1, 0
                    room = 1 << max(0, total.bit_length() - 1)
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and pack them into sequences of at most `window` tokens.

    A document is its text's ids and `end_id`; a null text has only `end_id`. `window` is a
    power of two. Returns one row per piece: the id, `start` (ids of the document before it),
    `length`, `ids_crc32` (of the ids as little-endian 32-bit numbers), `doc_tokens`,
    `sequence_id`, `offset` in that sequence, and `token_ids` unless `with_ids` is off.

    Each task packs the documents it reads, in blocks, so nothing is shuffled. Sequence ids
    are unique and depend only on how the input is divided among tasks, so a repeated task
    gives the same rows. Repeated rows are packed as documents of their own.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "token_ids"]
    names = names if with_ids else names[:-1]

    def block(keys: pa.Array, ids: np.ndarray, lengths: np.ndarray, first: int) -> pa.RecordBatch:
        document, start, length, sequence, offset = np.array(
            place(lengths, window), np.int64).reshape(-1, 5).T
        begin = (np.cumsum(lengths) - lengths)[document] + start
        raw = memoryview(ids.astype("<u4").tobytes())
        sums = [zlib.crc32(raw[4 * b:4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist())]
        columns = [keys.take(pa.array(document)), *map(pa.array, (
            start, length, np.array(sums, np.int64), lengths[document], first + sequence, offset))]
        if with_ids:
            shift = np.cumsum(length) - length
            order = np.repeat(begin - shift, length) + np.arange(int(length.sum()))
            columns.append(pa.ListArray.from_arrays(
                pa.array(np.append(shift, length.sum()), pa.int32()), pa.array(ids[order], pa.int32())))
        return pa.RecordBatch.from_arrays(columns, names)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        waiting, tokens = [], 0

        def packed() -> pa.RecordBatch:
            keys, ids, lengths = zip(*waiting)
            return block(pa.concat_arrays(keys), np.concatenate(ids), np.concatenate(lengths), first)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, lengths = token_ids(tokenizer_path).encode(part.column(1).to_pylist())
                waiting.append((part.column(0), np.insert(ids, np.cumsum(lengths), end_id), lengths + 1))
                tokens += len(waiting[-1][1])
                if tokens >= BLOCK_TOKENS:
                    yield packed()
                    first += tokens
                    waiting, tokens = [], 0
        if waiting:
            yield packed()

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        per_task, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
                  "sequence_id long, offset long" + ", token_ids array<int>" * with_ids).withColumnRenamed("id", id_col)
