"""Encoding text into the pieces of a SentencePiece BPE model, and decoding it again."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.llm.words import REMEMBERED_WORDS, Ragged, WordIndex

SPACE = "▁"
SPACE_BYTES = SPACE.encode()
#: Pairs of pieces whose merging a process remembers.
REMEMBERED_PAIRS = 1_000_000
#: Cuts before spaces and around line ends, and (finer) between Latin letters and ASCII signs.
#: Texts may be cut where no piece of the model crosses.
WORDS = re.compile(rb" *[^ \n]+| +|\n").findall
LETTERS_AND_SIGNS = re.compile(
    rb" *(?:[A-Za-z\x80-\xbf\xc3-\xc9]++(?![\xc2\xca-\xff])|[^ \nA-Za-z\x80-\xff]++(?![\x80-\xff])|[^ \n]+)| +|\n"
).findall


class Suffixes:
    """A sorted index of all places in a text, to `depth` letters."""

    def __init__(self, letters: np.ndarray, depth: int):
        self.letters, self.depth = np.concatenate([letters, np.zeros(depth, np.int64)]), depth
        rank, span = letters, 1
        while span < depth:  # ranks by 1, 2, 4, ... letters
            ahead = np.concatenate([rank[span:], np.zeros(min(span, len(rank)), np.int64)])
            rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + ahead, return_inverse=True)[1]
            span *= 2
        self.places = np.argsort(rank)

    def ranges(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in `places` each pattern's occurrences begin and end, by binary search."""
        inside = np.arange(self.depth) < lengths[:, None]

        def bound(after_equal: bool) -> np.ndarray:
            low = np.zeros(len(patterns), np.int64)
            high = np.full(len(patterns), len(self.places))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                at = self.places[np.minimum(middle, len(self.places) - 1)]
                gap = np.where(inside, self.letters[at[:, None] + np.arange(self.depth)] - patterns, 0)
                first = gap[np.arange(len(gap)), (gap != 0).argmax(axis=1)]
                right = open_ & ((first <= 0) if after_equal else (first < 0))
                low = np.where(right, middle + 1, low)
                high = np.where(open_ & ~right, middle, high)
            return low

        return bound(False), bound(True)


class PieceEncoder:
    """Encodes texts with one model, remembering the segments seen before.

    New segments are laid end to end and indexed. Each piece's occurrences are one range of
    the index; they are the edges of a graph over the text's places. Edges are followed in
    the order of their places. A piece may follow the last piece of the text before it only
    if merging would leave the two apart; exactly one path keeps to that, and it is the
    encoding that the model's merges give.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        spelled = [self.bytes_of.get(i, b"") for i in range(model.get_piece_size())]
        self.spelled = Ragged(np.uint8)
        self.spelled.extend(np.frombuffer(b"".join(spelled), np.uint8), np.fromiter(map(len, spelled), np.int64))
        self.pieces = list(self.ids)
        cut = [LETTERS_AND_SIGNS(self.bytes_of[i]) for i in plain]
        self.segments_of = LETTERS_AND_SIGNS if max(map(len, cut)) == 1 else WORDS
        self.lengths = np.fromiter(map(len, self.pieces), np.int64)
        self.patterns = np.zeros((len(self.pieces), int(self.lengths.max())), np.int64)
        self.patterns[np.arange(self.patterns.shape[1]) < self.lengths[:, None]] = self._letters("".join(self.pieces))
        self.apart: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.index, self.found = WordIndex(), Ragged(np.int32)
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()

    @staticmethod
    def _letters(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored adjacent pair, leftmost first, until no pair is a piece."""
        parts: list[str | None] = list(text)
        end = len(parts)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        waiting = [(-self.scores[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
        heapify(waiting)
        while waiting:
            _, i, joined = heappop(waiting)
            if parts[i] is None or (j := right[i]) == end or parts[i] + parts[j] != joined:
                continue  # one of the two has been merged since
            parts[i], parts[j], right[i] = joined, None, right[j]
            if right[j] < end:
                left[right[j]] = i
            for a in (left[i], i):
                if a >= 0 and right[a] < end and (pair := parts[a] + parts[right[a]]) in self.scores:
                    heappush(waiting, (-self.scores[pair], a, pair))
        return [part for part in parts if part is not None]

    def _stay_apart(self, a: str, b: str) -> bool:
        if (known := self.apart.get((a, b))) is None:
            self.apart[a, b] = known = a + b not in self.scores and self.merge(a + b) == [a, b]
        return known

    def _encode_segments(self, segments: list[str]) -> list[list[str]]:
        text = "\0".join(segments) + "\0"
        index = Suffixes(self._letters(text), self.patterns.shape[1])
        low, high = index.ranges(self.patterns, self.lengths)
        count = high - low
        shift = np.cumsum(count) - count
        places = index.places[np.repeat(low - shift, count) + np.arange(int(count.sum()))]
        numbers = np.repeat(np.arange(len(count)), count)
        order = np.argsort(places)
        last: list[str | None] = [None] * (len(text) + 1)
        pieces, apart, stay_apart = self.pieces, self.apart, self._stay_apart
        starts = np.zeros(len(text) + 1, bool)
        starts[0] = True
        starts[1:] = self._letters(text) == 0
        begins = starts.tolist()
        for place, number in zip(places[order].tolist(), numbers[order].tolist()):
            before = last[place]
            piece = pieces[number]
            if begins[place]:
                last[place + len(piece)] = piece
            elif before is None:
                # A letter that no piece holds stands alone and merges with nothing.
                if text[place - 1] not in self.scores:
                    last[place + len(piece)] = piece
            else:
                known = apart.get((before, piece))
                if stay_apart(before, piece) if known is None else known:
                    last[place + len(piece)] = piece
        found, end = [], 0
        for segment in segments:
            begin, end = end, end + len(segment)
            path, at = [], end
            while at > begin:
                path.append(piece := last[at] or text[at - 1])
                at -= len(piece)
            found.append(path[::-1])
            end += 1
        return found

    def _learn(self, segments: list[str]) -> None:
        # Runs of spaces hold pieces of equal score, whose merges depend on their place.
        runs = {s for s in segments if SPACE * 3 in s}
        simple = [s for s in segments if s not in runs]
        found = dict(zip(simple, self._encode_segments(simple)))
        found |= {s: self.merge(s) for s in runs}
        ids = [[i for piece in found[s] for i in (
            [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])]
            for s in segments]
        self.found.extend(np.array([i for own in ids for i in own], np.int32),
                          np.fromiter(map(len, ids), np.int64))

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's number of ids."""
        if len(self.index) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.index)
        codes, segments = self.index.codes(
            [self.segments_of(b" " + t.replace(SPACE_BYTES, b" ")) if t else [] for t in texts])
        if len(self.index) > known:
            self._learn([s.decode().replace(" ", SPACE) for s in self.index.since(known)])
        ends = np.concatenate([[0], np.cumsum(self.found.lengths(codes))])[np.cumsum(segments)]
        return self.found.take(codes), np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The texts of ids laid end to end, without the space that encoding puts first."""
        spelled = self.spelled.take(ids).tobytes()
        places = np.concatenate([[0], np.cumsum(self.spelled.lengths(ids))])
        ends = np.cumsum(lengths)
        return [spelled[begin + 1:end] for begin, end in zip(
            places[ends - lengths].tolist(), places[ends].tolist())]


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """This Python process's encoder for the model at `path`; it outlives a task."""
    return PieceEncoder(path)


def _encoded(encoder: PieceEncoder, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices of a batch of (id, text) with their ids and numbers of ids."""
    for at in range(0, batch.num_rows, 2000):
        part = batch.slice(at, 2000)
        yield part, *encoder.encode(part.column(1).to_pylist())


def _lists(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(ids))


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each row's id, `piece_ids` and `n_pieces`, as the SentencePiece library encodes it.

    No begin or end ids are added. A null or empty text has no pieces. Made for BPE models
    with byte fallback that leave the text's letters as they are.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, lengths in _encoded(piece_encoder(model_path), batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _lists(ids, lengths), pa.array(lengths)],
                    ["id", "piece_ids", "n_pieces"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        per_batch, f"id {id_type}, piece_ids array<int>, n_pieces long").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids") -> DataFrame:
    """Add `decoded`, the text that each row's piece ids stand for; null ids give null.

    Spaces and the letter that stands for them in pieces both decode to spaces. Bytes that
    are not valid UTF-8 together, which only ids from elsewhere hold, become U+FFFD.
    """
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in encoded.drop("decoded").dtypes)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_encoder(model_path).decode
        for batch in batches:
            lists = batch.column(ids_col)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = [text.decode(errors="replace") if known else None
                     for text, known in zip(decode(ids, lengths), lists.is_valid().to_pylist())]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.drop("decoded").mapInArrow(per_batch, f"{kinds}, decoded string")


def encode_and_check(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """`encode_pieces` with `round_trip`: whether decoding the ids gives the text again.

    It does unless the text holds the letter that stands for a space in pieces. A null text
    is compared as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for part, ids, lengths in _encoded(encoder, batch):
                same = [own == (text or b"") for own, text in zip(
                    encoder.decode(ids, lengths), part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _lists(ids, lengths), pa.array(lengths), pa.array(same, pa.bool_())],
                    ["id", "piece_ids", "n_pieces", "round_trip"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        per_batch, f"id {id_type}, piece_ids array<int>, n_pieces long, round_trip boolean"
    ).withColumnRenamed("id", id_col)
