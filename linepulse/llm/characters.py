"""Code point lookup tables for vectorised character classification."""

from __future__ import annotations

import sys

import numpy as np

OTHER, LOWER, UPPER, DIGIT, SPACE = range(5)


class CharacterTable:
    """Character class (``kinds``) and lowercase form (``folded``) by code point. Uncased letters are ``LOWER``."""

    def __init__(self) -> None:
        self.folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self.kinds = np.full(len(self.folded), OTHER, np.uint8)
        # Letters and digits exist only in the first four Unicode planes.
        characters = self.folded[:0x40000].view("U1")
        predicates = {
            LOWER: np.strings.isalpha,
            UPPER: np.strings.isupper,
            DIGIT: np.strings.isdigit,
        }
        for kind, predicate in (predicates | {SPACE: np.strings.isspace}).items():
            self.kinds[np.flatnonzero(predicate(characters))] = kind
        uppercase = np.flatnonzero(self.kinds == UPPER)
        self.folded[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase.tolist()
        ]

    def set_kind(self, characters: str, kind: int) -> None:
        self.kinds[[ord(character) for character in characters]] = kind
