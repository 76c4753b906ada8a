"""Language identification with a linear-chain conditional random field over words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_signals.llm.sampling import first_rows
from mention_signals.llm.words import REMEMBERED_WORDS, Ragged, WordIndex, sums_by_document

UNKNOWN = "und"
#: Numbers that features are hashed to.
FEATURES = 1 << 17
#: Words in one chain. Longer texts are labelled in chains of this length.
CHAIN = 128
#: Letters with their marks. A mark alone, as many emoji carry one, is no word.
WORDS = regex.compile(r"\p{M}*\p{L}[\p{L}\p{M}]*").findall


def word_features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Hashed features: prefixes, suffixes, character n-grams, and which languages list the word."""
    marked = f"^{word}$"
    names = [f"<{word[:n]}" for n in (1, 2, 3)] + [f">{word[-n:]}" for n in (1, 2, 3, 4)]
    names += [marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1)]
    names.append(f"={lexicon.get(word, 0)}")
    return [crc32(name.encode()) % FEATURES for name in names]


def letter_triples(word: str) -> list[str]:
    marked = f"^{word}$"
    return [marked[i:i + 3] for i in range(len(marked) - 2)]


@dataclass
class Field:
    """Learned weights: features by language, and language by following language.

    `triples` holds the letter triples that the training words have more than once.
    """

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    follow: np.ndarray
    triples: frozenset[str]

    def familiarity(self, word: str) -> float:
        """0 to 1: how much of the word is built as words of the learned languages are."""
        own = letter_triples(word)
        return (sum(t in self.triples for t in own) / len(own)) ** 3


def posteriors(emit: np.ndarray, real: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label chances and the summed label-pair chances, by forward-backward.

    `emit` holds exponentiated scores by place, chain and label; places without a word (where
    `real` is false) have 1 throughout. `follow` holds exponentiated transitions.
    """
    ahead, pairs = np.empty_like(emit), np.zeros_like(follow)
    for t in range(len(emit)):
        now = (ahead[t - 1] @ follow if t else 1) * emit[t]
        ahead[t] = now / now.sum(1, keepdims=True)
    back = np.ones_like(ahead[0])
    share = np.empty_like(ahead)
    for t in range(len(emit) - 1, -1, -1):
        share[t] = ahead[t] * back
        share[t] /= share[t].sum(1, keepdims=True)
        if t:
            reach = emit[t] * back
            both = ahead[t - 1] * real[t][:, None]
            whole = ((both @ follow) * reach).sum(1, keepdims=True)
            pairs += (both / np.where(whole > 0, whole, 1)).T @ reach * follow
            back = reach @ follow.T
            back /= back.sum(1, keepdims=True)
    return share, pairs


class Labeller:
    """Applies a field to texts, remembering the scores of words seen before."""

    def __init__(self, field: Field):
        self.field = field
        self.forget()

    def forget(self) -> None:
        self.index, self.emit = WordIndex(), np.empty((0, len(self.field.languages)), np.float32)
        self.familiar = np.empty(0)

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Label chances and familiarity of every word, end to end, and each text's number of words."""
        if len(self.index) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.index)
        codes, lengths = self.index.codes([WORDS(t.lower()) if t else [] for t in texts])
        if len(self.index) > known:
            features = [word_features(w, self.field.lexicon) for w in self.index.since(known)]
            sizes = np.fromiter(map(len, features), np.int64)
            flat = np.fromiter((f for own in features for f in own), np.int64, int(sizes.sum()))
            scores = np.add.reduceat(self.field.weights[flat], np.cumsum(sizes) - sizes)
            scores -= scores.max(axis=1, keepdims=True)
            self.emit = np.concatenate([self.emit, np.exp(np.maximum(scores, -30)).astype(np.float32)])
            self.familiar = np.append(self.familiar, [self.field.familiarity(w) for w in self.index.since(known)])
        chains = -(-lengths // CHAIN)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        chain = np.repeat(np.cumsum(chains) - chains, lengths) + place // CHAIN
        emit = np.ones((CHAIN, int(chains.sum()), self.emit.shape[1]), np.float32)
        real = np.zeros(emit.shape[:2], bool)
        emit[place % CHAIN, chain], real[place % CHAIN, chain] = self.emit[codes], True
        share, _ = posteriors(emit, real, np.exp(self.field.follow).astype(np.float32))
        return share[place % CHAIN, chain], self.familiar[codes], lengths


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 2_000,
          run_words: int = 16, steps: int = 60) -> Field:
    """Fit the field on at most `per_language` runs of `run_words` words of each language.

    The only labels are those of whole documents. Runs of different documents are therefore
    joined into chains, as in texts that switch between languages; the field learns from
    those how rarely a language follows another. Runs are chosen by a hash of their words.
    The lexicon lists the words that a language's runs hold more than once.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                words = WORDS(text.as_py().lower())
                own = [words[i:i + run_words] for i in range(0, len(words), run_words)][:-1] or [words]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(own), pa.string()), pa.array(own, pa.list_(pa.string()))],
                    ["lang", "words"])

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = dict(labelled.groupBy(lang_col).count().collect())
    if not sizes:
        return Field([], {}, np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)), frozenset())
    # Enough documents of each language for its runs, whatever the table's size.
    wanted = {lang: max(1, n // (2 * per_language)) for lang, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])
    few = labelled.where(F.pmod(F.xxhash64(text_col), F.get(F.array(F.element_at(share, F.col(lang_col))), 0)) == 0)
    found = few.select(F.col(lang_col).alias("lang"), F.col(text_col)).mapInArrow(
        runs, "lang string, words array<string>").where(F.size("words") > 0)
    order = F.xxhash64("words")
    sample = first_rows(found, "lang", [order, F.col("words")], per_language).orderBy(order, "lang").select(
        "lang", "words").collect()
    languages = sorted(sizes)
    number = {lang: i for i, lang in enumerate(languages)}
    counts = Counter((word, row.lang) for row in sample for word in row.words)
    lexicon: dict[str, int] = {}
    for (word, lang), n in counts.items():
        if n > 1:
            lexicon[word] = lexicon.get(word, 0) | 1 << number[lang]
    triples: Counter[str] = Counter()
    for (word, _), n in counts.items():
        for triple in letter_triples(word):
            triples[triple] += n
    weights, follow = _fit(languages, lexicon, [(number[r.lang], r.words) for r in sample], run_words, steps)
    return Field(languages, lexicon, weights, follow, frozenset(t for t, n in triples.items() if n > 1))


def _fit(languages: list[str], lexicon: dict[str, int], runs: list[tuple[int, list[str]]],
         run_words: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Climb the chains' log-likelihood with per-weight step sizes."""
    joined = 4
    index = WordIndex()
    codes, lengths = index.codes([words for _, words in runs])
    features = Ragged(np.int64)
    # A word of the training runs is always in some lexicon count; half of them pretend not to
    # be listed, so that the field also learns to do without.
    own = [word_features(w, lexicon if crc32(w.encode()) % 2 else {}) for w in index]
    features.extend(np.concatenate([np.array(f) for f in own]), np.fromiter(map(len, own), np.int64))
    flat, sizes = features.values, np.diff(features.starts)
    chains = -(-len(runs) // joined)
    run = np.repeat(np.arange(len(runs)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = (run % joined * run_words + place, run // joined)
    labels = np.array([label for label, _ in runs])[run]
    real = np.zeros((joined * run_words, chains), bool)
    real[at] = True
    grid = np.zeros(real.shape, np.int64)
    grid[at] = labels
    adjacent = real[1:] & real[:-1]
    k = len(languages)
    pairs_seen = np.zeros((k, k))
    np.add.at(pairs_seen, (grid[:-1][adjacent], grid[1:][adjacent]), 1)
    weights, follow = np.zeros((FEATURES, k)), np.zeros((k, k))
    moved, moved_follow = np.full_like(weights, 1e-8), np.full_like(follow, 1e-8)
    for _ in range(steps):
        scores = np.add.reduceat(weights[flat], features.starts[:-1])
        scores -= scores.max(axis=1, keepdims=True)
        emit = np.ones((*real.shape, k))
        emit[at] = np.exp(np.maximum(scores, -30))[codes]
        share, pairs = posteriors(emit, real, np.exp(follow))
        error = -share[at]
        error[np.arange(len(codes)), labels] += 1
        by_word = np.stack([np.bincount(codes, error[:, i], len(index)) for i in range(k)], 1)
        spread = np.repeat(by_word, sizes, axis=0)
        slope = np.stack([np.bincount(flat, spread[:, i], FEATURES) for i in range(k)], 1) / len(codes)
        slope -= 1e-6 * weights
        slope_follow = (pairs_seen - pairs) / len(codes) - 1e-4 * follow
        moved += slope ** 2
        moved_follow += slope_follow ** 2
        weights += 0.2 * slope / np.sqrt(moved)
        follow += 0.2 * slope_follow / np.sqrt(moved_follow)
    return weights.astype(np.float32), follow


def identify_language(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """All columns of `docs` with `lang_pred`, its `score` (0 to 1), `lang_shares` and `familiar`.

    A text's language is the one with the largest mean chance over its words; the score is
    that mean. `lang_shares` maps every learned language to its mean chance, which shows
    mixed texts. Those chances only compare the learned languages with each other; `familiar`
    (0 to 1) says how much the text's words are built like theirs at all, and is low for
    other languages and for gibberish. A text that is null or has no letters is `und` with score 0.
    Columns of those names are replaced.
    """
    new = ("lang_pred", "score", "lang_shares", "familiar")
    kept = [c for c in docs.columns if c not in new]
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in docs.select(*kept).dtypes)
    languages = field.languages

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(field)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                means = np.zeros((part.num_rows, max(1, len(languages))))
                found, familiar = np.zeros(part.num_rows, bool), np.zeros(part.num_rows)
                if languages:
                    share, known, lengths = labeller.label(part.column(text_col).to_pylist())
                    found = lengths > 0
                    sums = np.stack([sums_by_document(s, lengths) for s in share.T.astype(float)], 1)
                    means = np.clip(sums / np.maximum(lengths, 1)[:, None], 0, 1)
                    familiar = sums_by_document(known, lengths) / np.maximum(lengths, 1)
                best = means.argmax(axis=1)
                names = [languages[b] if ok else UNKNOWN for b, ok in zip(best, found)]
                shares = [list(zip(languages, row)) if ok else [] for row, ok in zip(means.tolist(), found)]
                yield part.append_column("lang_pred", pa.array(names, pa.string())).append_column(
                    "score", pa.array(means.max(axis=1))).append_column(
                    "lang_shares", pa.array(shares, pa.map_(pa.string(), pa.float64()))).append_column(
                    "familiar", pa.array(familiar))

    return docs.select(*kept).mapInArrow(
        per_batch, f"{kinds}, lang_pred string, score double, lang_shares map<string, double>, familiar double")
