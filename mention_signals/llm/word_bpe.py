"""Splitting text the way a word-level BPE tokenizer file does, one distinct word at a time.

The tokenizer joins Unicode forms, lower-cases, drops white space and merges bytes inside
runs of letters, single digits and runs of other signs. Nothing crosses white space, so a
text's tokens are those of its words. The work can then be done once per distinct word.
"""

from __future__ import annotations

import json
from functools import cache

import regex
from tokenizers import Tokenizer

END_OF_WORD = "</w>"
#: Letters up to here have the same case and composition rules in every Unicode version.
LAST_LATIN = "ɏ"


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = {b: letter for b, letter in _byte_letters().items()}


class WordBpe:
    """A tokenizer file's rules for special strings, words and merges."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        #: Cuts a word in lower case into the runs that merges stay inside.
        self.pieces_of = regex.compile(pattern).findall
        #: As above for words on lines of their own, with the line feeds as pieces.
        self.pieces_of_lines = regex.compile(pattern + r"|\n").findall
        self.specials = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.split_specials = regex.compile(
            "(" + "|".join(map(regex.escape, self.specials)) + ")").split
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): rank
                      for rank, m in enumerate(rules["model"]["merges"])}

    def lower(self, text: bytes | None) -> bytes:
        """The text with A-Z in lower case, unless a special string may occur."""
        return text and (text if b"<|" in text else text.lower()) or b""

    def words(self, text: bytes | None) -> list[bytes]:
        """Words between ASCII white space, in lower case as by `lower`."""
        return self.lower(text).split()

    def pieces(self, word: str) -> list[str]:
        """The runs of byte letters that merges stay inside; special strings are left out."""
        if max(word) <= LAST_LATIN:
            return ["".join(map(BYTE_LETTERS.__getitem__, piece.encode()))
                    for piece in self.pieces_of(word.lower())]
        plain = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]


@cache
def word_bpe(path: str) -> WordBpe:
    """The tokenizer at `path`, read once per Python process."""
    return WordBpe(path)
