"""Convert texts to templates: lowercase tokens with numbers, units and names replaced by typed placeholders."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linepulse.llm import arrays
from linepulse.llm.characters import DIGIT, LOWER, OTHER, SPACE, UPPER, CharacterTable

# A slot value stores its type in the two lowest bits. Literal tokens have the value 0.
LITERAL, NUMBER, UNIT, NAME = range(4)
TYPE_BITS = 3
WITH_NUMBERS, WITH_NAMES, VERBATIM = range(3)

# English number words, common units, gendered pronouns (which can change with a name), and common sentence starters
# that should not be treated as names.
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
)
_UNIT_SIGNS = "$€£¥%°"
_UNIT_WORDS = "mm cm m km ft mph kph mg g kg oz ml l ms s sec min h hr yen percent"
_REGULAR_UNITS = (
    "meter metre kilometer kilometre yard mile gram kilogram ton ounce lb pound liter litre cup gallon second minute "
    "hour day week month year cent dollar euro degree"
)
_UNIT_PLURALS = {unit: f"{unit}s" for unit in _REGULAR_UNITS.split()} | {
    "inch": "inches",
    "foot": "feet",
}
_PRONOUNS = "he she him her his hers himself herself"
_SENTENCE_STARTERS = (
    "a after all an and as at before but by each every find for from he her his how if in is it its of on she so that "
    "the their then there these they this to we what when where which while who why with you"
)
_PRONOUN_SYMBOL = NAME + 1
_SINGLE_CHAR_TOKEN = SPACE + 1
_KANA_AND_IDEOGRAPHS = slice(0x3040, 0xA000)


class Template(NamedTuple):
    """The tokens of a batch of texts. ``symbols`` are used for matching, and ``values`` hold the slot values."""

    symbols: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class Canonicaliser:
    """Builds templates by tokenising texts into runs of letters or digits, ignoring case, punctuation and spacing."""

    def __init__(self) -> None:
        self._characters = CharacterTable()
        self._characters.set_kind(_UNIT_SIGNS, _SINGLE_CHAR_TOKEN)
        self._characters.kinds[_KANA_AND_IDEOGRAPHS] = _SINGLE_CHAR_TOKEN
        self._folded = (self._characters.folded % 0xFFFF).astype(np.uint16)
        singulars = " ".join(_UNIT_PLURALS)
        plurals = " ".join(_UNIT_PLURALS.values())
        self._numbers, self._units, self._pronouns, self._openers = (
            _Lexicon(self._tokens(pa.array([words]))[-1])
            for words in (
                _NUMBER_WORDS,
                f"{_UNIT_SIGNS} {_UNIT_WORDS} {singulars} {plurals}",
                _PRONOUNS,
                _SENTENCE_STARTERS,
            )
        )
        unit_hashes = self._tokens(pa.array([plurals, singulars]))[-1].reshape(2, -1)
        self._plurals, self._singulars = unit_hashes[:, np.argsort(unit_hashes[0])]

    def readings(self, texts: pa.Array) -> tuple[Template, Template, Template]:
        """Return three templates: one with number and unit slots, one that adds name slots, and one with no slots.

        Names are detected by capitalisation, so the second template is case-sensitive. It also maps gendered pronouns
        to one symbol, since they may change with the name. A slot can absorb an adjacent word, so only the third
        template of a passage is independent of its surrounding context.
        """
        code_points, kinds, tokens, hashes = self._tokens(texts)
        has_previous = np.ones(len(hashes) + 1, bool)
        has_previous[tokens.offsets] = False
        first_char_kinds = kinds[tokens.starts]

        is_number = (first_char_kinds == DIGIT) | self._numbers.holds(hashes)
        types = is_number * np.uint8(NUMBER)
        numbers = np.flatnonzero(is_number)
        following = numbers[has_previous[numbers + 1]] + 1
        preceding = numbers[has_previous[numbers]] - 1
        unit_candidates = np.concatenate(
            [following, preceding[first_char_kinds[preceding] == _SINGLE_CHAR_TOKEN]]
        )
        types[unit_candidates[self._units.holds(hashes[unit_candidates])]] = UNIT
        units = np.flatnonzero(types == UNIT)
        value_hashes = hashes.copy()
        value_hashes[units] = self._in_singular(hashes[units])

        capitalised = np.flatnonzero(
            (first_char_kinds == UPPER)
            & (types == LITERAL)
            & (tokens.ends - tokens.starts > 1)
        )
        is_name = (
            kinds[tokens.starts[capitalised] + 1] == LOWER
        ) & ~self._openers.holds(hashes[capitalised])
        types_with_names = types.copy()
        types_with_names[capitalised[is_name]] = NAME
        gender_neutral_hashes = np.where(
            self._pronouns.holds(hashes), _PRONOUN_SYMBOL, hashes
        )

        def build_template(types: np.ndarray, literals: np.ndarray) -> Template:
            slots = np.flatnonzero(types)
            # Merge adjacent tokens of the same type, so "Mary Ann" and "twenty-five" each fill one slot.
            separators = tokens.starts[slots] - 1
            is_continuation = (
                has_previous[slots]
                & (types[slots - 1] == types[slots])
                & (tokens.ends[slots - 1] == separators)
            )
            is_continuation &= (code_points[separators] == ord(" ")) | (
                code_points[separators] == ord("-")
            )
            heads = slots[~is_continuation]
            tails = slots[is_continuation]
            symbols = literals.copy()
            values = np.zeros_like(hashes)
            symbols[heads] = types[heads]
            slot_starts = np.flatnonzero(~is_continuation)
            ranks = arrays.concat_ranges(
                0, np.diff(slot_starts, append=len(slots))
            ).astype(np.uint64)
            values[heads] = (
                np.add.reduceat(arrays.mix64(value_hashes[slots] + ranks), slot_starts)
                << 2
                | types[heads]
            )
            offsets = tokens.offsets - np.searchsorted(tails, tokens.offsets)
            return Template(
                np.delete(symbols, tails), np.delete(values, tails), offsets
            )

        verbatim = Template(hashes, np.zeros_like(hashes), tokens.offsets)
        return (
            build_template(types, hashes),
            build_template(types_with_names, gender_neutral_hashes),
            verbatim,
        )

    def _in_singular(self, units: np.ndarray) -> np.ndarray:
        """Map plural unit hashes to singular ones, so a unit's slot value does not depend on the quantity."""
        indices = np.searchsorted(self._plurals[:-1], units)
        return np.where(
            self._plurals[indices] == units, self._singulars[indices], units
        )

    def _tokens(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, arrays.Spans, np.ndarray]:
        code_points, offsets = arrays.flatten_code_points(texts)
        kinds = np.append(
            self._characters.kinds.take(code_points), np.full(2, OTHER, np.uint8)
        )
        in_token = (kinds != OTHER) & (kinds != SPACE)
        after_digit = np.flatnonzero(kinds == DIGIT) + 1
        # Keep "1,250.5" as one token, but split "5kg" into two.
        separators = after_digit[
            (kinds[after_digit] == OTHER) & (kinds[after_digit + 1] == DIGIT)
        ]
        separators = separators[
            ~np.isin(separators, offsets) & ~np.isin(separators + 1, offsets)
        ]
        in_token[
            separators[
                (code_points[separators] == ord("."))
                | (code_points[separators] == ord(","))
            ]
        ] = True
        suffixes = after_digit[
            (kinds[after_digit] == LOWER) | (kinds[after_digit] == UPPER)
        ]
        single_chars = np.flatnonzero(kinds == _SINGLE_CHAR_TOKEN)
        tokens = arrays.runs(
            in_token[: len(code_points)],
            offsets,
            np.concatenate([suffixes, single_chars, single_chars + 1]),
        )
        return (
            code_points,
            kinds,
            tokens,
            arrays.span_hashes(
                self._folded.take(code_points), tokens.starts, tokens.ends
            ),
        )


class _Lexicon:
    """A small set of hashes. A lookup table on the low bits rejects most non-members before the binary search."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = np.sort(hashes)
        self._likely = np.bincount(hashes.astype(np.uint16), minlength=1 << 16) > 0

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        mask = self._likely.take(hashes.astype(np.uint16))
        candidates = hashes[mask]
        mask[mask] = (
            self._hashes[np.searchsorted(self._hashes[:-1], candidates)] == candidates
        )
        return mask
