"""Numbering distinct words inside a task, so costly work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct words a task remembers before it starts afresh; bounds its memory, not its input.
REMEMBERED_WORDS = 400_000


class WordIndex(dict):
    """Maps words to numbers in order of first sight; looking up a new word adds it."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number

    def codes(self, documents: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The word numbers of all documents end to end, and each document's word count."""
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        flat = np.fromiter(map(self.__getitem__, chain.from_iterable(documents)),
                           np.int32, int(lengths.sum()))
        return flat, lengths

    def only(self, numbers: np.ndarray) -> WordIndex:
        """A new index of the words with these numbers, numbered afresh in that order."""
        words = np.fromiter(self, object, len(self))[numbers]
        return WordIndex(zip(words.tolist(), range(len(words))))

    def since(self, known: int) -> Iterator:
        """Words added after the first `known` ones."""
        return islice(self, known, None)


class Ragged:
    """Arrays of differing lengths stored end to end, read back for many rows at once."""

    def __init__(self, dtype):
        self.values = np.empty(0, dtype)
        self.starts = np.zeros(1, np.int64)

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self.starts[rows + 1] - self.starts[rows]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The arrays of `rows`, end to end."""
        lengths = self.lengths(rows)
        first = np.cumsum(lengths) - lengths
        return self.values[np.repeat(self.starts[rows] - first, lengths)
                           + np.arange(int(lengths.sum()))]


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words between ASCII white space, the number of each word in turn, and words per text."""
    column = pc.ascii_trim_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
    full = pc.greater(pc.binary_length(column), 0)
    split = pc.ascii_split_whitespace(column.filter(full))
    lengths = np.zeros(len(texts), np.int64)
    lengths[full.to_numpy(zero_copy_only=False)] = split.value_lengths().to_numpy()
    words = split.flatten().dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), lengths


def sums_by_document(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values of each document; documents without any get 0."""
    totals = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return totals[ends] - totals[ends - lengths]


def ascii_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and other letters as they are."""
    return text.lower().split() if text else []


def texts_as_bytes(column) -> Iterable[bytes | None]:
    """The UTF-8 texts of an Arrow binary column."""
    return column.to_pylist()
