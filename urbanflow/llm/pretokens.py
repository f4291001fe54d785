"""Splitting texts where byte-level tokenizers never merge, and a bounded table of encodings.

A byte-level tokenizer starts a new piece at every space that a non-space follows, so
the text between two such spaces always gets the same ids.  Encoding each distinct
stretch once and looking up the rest is many times faster than encoding whole texts.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable

import regex

# Split pattern that belongs to the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?= \S)")

# Stretches longer than this are encoded each time instead of being remembered.
_LONGEST_KEPT = 64


def pretokens(text: str) -> list[str]:
    """The text cut before every space that a non-space follows; joined, they are the text."""
    if "\0" in text or _SPACE_BEFORE_SPACE.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


class PieceTable(dict):
    """What ``encode`` returns for each pretoken, worked out on first use.

    Holds at most ``limit`` entries: a full table starts anew, and frequent pretokens
    are back after a few texts.  Results never depend on what the table holds.
    """

    def __init__(self, encode: Callable[[str], object], limit: int = 1 << 19):
        super().__init__()
        self._encode = encode
        self._limit = limit

    def __missing__(self, piece: str):
        value = self._encode(piece)
        if len(piece) <= _LONGEST_KEPT:
            if len(self) >= self._limit:
                self.clear()
            self[piece] = value
        return value


def encodings(encode: Callable[[str], object], join: Callable[[Iterable], object], split_pattern: str = SPLIT_PATTERN,
              special: Iterable[str] = ()) -> PieceTable:
    """Encodings of pretokens, put together by ``join`` from those of their parts.

    ``encode`` sees each match of the split pattern once while it is remembered.  Pretokens
    with a ``special`` string are handed to it whole.
    """
    parts, special = regex.compile(split_pattern).findall, tuple(special)
    pieces = PieceTable(encode)

    def encode_pretoken(pretoken: str):
        if any(s in pretoken for s in special):
            return encode(pretoken)
        return join(map(pieces.__getitem__, parts(pretoken)))

    return PieceTable(encode_pretoken, limit=1 << 18)


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def library_encodings(tokenizer_json: str, keep: Callable[[list[int]], object], join: Callable[[Iterable], object]) -> PieceTable:
    """What ``keep`` makes of the ids that the tokenizers library gives each pretoken, without added tokens.

    For a plain byte-level tokenizer, the split into pieces and bytes happens here, the library's model merges
    each piece, and ``join`` puts the pieces of a pretoken together.  That takes about half the time of the
    library's whole pipeline, which other tokenizers and pretokens with special strings go through.
    """
    from tokenizers import Tokenizer

    tokenizer, parts = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole = lambda pretoken: keep(tokenizer.encode(pretoken, add_special_tokens=False).ids)
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if parts.get("normalizer") or not plain.items() <= (parts.get("pre_tokenizer") or {}).items():
        return PieceTable(whole)
    added = [re.escape(t["content"]) for t in parts.get("added_tokens") or []]
    special = re.compile("|".join(added) or r"(?!)").search
    characters = "".join(shown for _, shown in sorted(_byte_characters().items()))
    split, merge = regex.compile(SPLIT_PATTERN).findall, tokenizer.model.tokenize

    def encode_piece(piece: str):
        return keep([t.id for t in merge(codecs.charmap_decode(piece.encode(), "strict", characters)[0])])

    pieces = PieceTable(encode_piece, limit=1 << 18)

    def encode(pretoken: str):
        if pretoken[1:].isalpha() and pretoken[0] == " ":
            return encode_piece(pretoken)
        return whole(pretoken) if special(pretoken) else join(map(pieces.__getitem__, split(pretoken)))

    # Twice as many entries as usual: most of the time goes into rare pretokens, and this saves a third of them.
    return PieceTable(encode, limit=1 << 20)
