"""Counting a text's tokens without producing them."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.llm.word_bpe import END_OF_WORD, WordBpe, word_bpe
from mention_signals.llm.words import REMEMBERED_WORDS, WordIndex, sums_by_document


def merged_length(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many tokens byte-pair merging leaves of a piece: its letters minus its merges.

    Letters form a linked list. A heap holds the adjacent pairs that can merge; the pair of
    lowest rank merges first, the leftmost among equals. Pairs whose parts have merged
    elsewhere meanwhile are skipped when they come up.
    """
    parts = [*piece[:-1], piece[-1] + END_OF_WORD]
    left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(parts, parts[1:]))
            if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heappop(heap)
        j = right[i]
        if j >= len(parts) or (parts[i], parts[j]) != pair:
            continue
        parts[i], parts[j] = "".join(pair), ""
        right[i] = after = right[j]
        merges += 1
        if after < len(parts):
            left[after] = i
            if (rank := ranks.get(new := (parts[i], parts[after]))) is not None:
                heappush(heap, (rank, i, new))
        if (before := left[i]) >= 0 and (rank := ranks.get(new := (parts[before], parts[i]))) is not None:
            heappush(heap, (rank, before, new))
    return len(parts) - merges


class TokenCounter:
    """Token counts of texts, remembering those of the words seen before."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.forget()

    def forget(self) -> None:
        self.index, self.counts, self.piece_lengths = WordIndex(), np.empty(0, np.int64), {}

    def _word(self, word: bytes) -> int:
        total, lengths = 0, self.piece_lengths
        for part in self.bpe.split_specials(text) if "<|" in (text := word.decode()) else (text,):
            if part in self.bpe.specials:
                total += 1
            elif part:
                for piece in self.bpe.pieces(part):
                    if (n := lengths.get(piece)) is None:
                        lengths[piece] = n = merged_length(piece, self.bpe.ranks)
                    total += n
        return total

    def count(self, texts: list[bytes | None]) -> np.ndarray:
        if len(self.index) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.index)
        codes, lengths = self.index.codes([self.bpe.words(t) for t in texts])
        new = np.fromiter(map(self._word, self.index.since(known)), np.int64, len(self.index) - known)
        self.counts = np.concatenate([self.counts, new])
        return sums_by_document(self.counts[codes], lengths)


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """This Python process's counter for the tokenizer at `path`; it outlives a task."""
    if path not in _counters:
        _counters[path] = TokenCounter(word_bpe(path))
    return _counters[path]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 2048) -> DataFrame:
    """Each row's id, `n_bytes` (UTF-8), `n_tokens` and whether they are over `limit`.

    Counts equal those of the tokenizer library without begin or end tokens; special strings
    inside a text count as one token each, as they do there. A null text counts as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens = np.concatenate([np.empty(0, np.int64), *(
                counter(tokenizer_path).count(texts[i:i + 1000]) for i in range(0, len(texts), 1000))])
            sizes = np.fromiter((len(t or b"") for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        per_batch, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    ).withColumnRenamed("id", id_col)
