"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from crewledger.llm.batches import Characters, HashIndex, Words, mix64

LITERAL, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

# English lexicon by token kind. Literal words are never names, even at the start of a sentence.
_WORDS_BY_KIND = {
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen""",
    UNIT: """
        mm cm m km ft mg g kg lb lbs oz ml l sec min hr hrs mph kph percent
        inch inches foot feet""",
    LITERAL: """
        a after all an and are as at before but by calculate did do does each every find for from
        he her his how if in is it its no not of on or she so that the their then there these they
        this to was we were what when where which while who why with you""",
}
# Units that take an "s" in the plural.
_COUNTED_UNITS = """
    millimeter centimeter meter metre kilometer kilometre yard mile gram kilogram ounce pound ton
    milliliter liter litre cup gallon second minute hour day week month year cent dollar euro
    degree"""


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, where text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``symbols`` holds the word hashes or placeholders used for n-gram matching. ``values`` holds the
    hashes of the original words, with the token kind in the lowest bits. Token ``t`` covers the
    words ``word_bounds[t]:word_bounds[t + 1]``.
    """

    symbols: np.ndarray
    values: np.ndarray
    word_bounds: np.ndarray
    bounds: np.ndarray


class Canonicaliser:
    """Detects the numbers, names and units to replace with placeholders.

    A number starts with a digit or is a number word, a unit comes from the lexicon, and a name is
    any other capitalised word. Adjacent words of the same kind, as in "3.5" or "Mary Ann", are
    merged into one placeholder.
    """

    def __init__(self):
        kinds = {
            word: kind
            for kind, words in _WORDS_BY_KIND.items()
            for word in words.split()
        }
        kinds |= {
            unit + suffix: UNIT
            for unit in _COUNTED_UNITS.split()
            for suffix in ("", "s")
        }
        hashes = Words.of(Characters(kinds)).hashes
        order = np.argsort(hashes)
        self._listed = HashIndex(hashes[order])
        self._listed_kinds = np.array(list(kinds.values()), np.uint8)[order]

    def read(self, texts: Sequence[str]) -> tuple[Words, Tokens, Tokens]:
        """Return the words, verbatim tokens and template tokens of the texts."""
        characters = Characters(texts)
        words = Words.of(characters, split_unspaced=True)
        all_bounds = np.arange(len(words.hashes) + 1)
        verbatim = Tokens(
            words.hashes, np.zeros_like(words.hashes), all_bounds, words.bounds
        )

        kinds = self._kinds(characters, words)
        same_kind_idx = (
            np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)) + 1
        )
        prev_ends = words.ends[same_kind_idx - 1]
        should_merge = (words.starts[same_kind_idx] == prev_ends + 1) & (
            characters.points[prev_ends] != ord("\n")
        )
        word_bounds = np.delete(all_bounds, same_kind_idx[should_merge])
        token_starts = word_bounds[:-1]
        token_hashes = np.add.reduceat(words.hashes, token_starts)
        kinds = kinds[token_starts].astype(np.uint64)
        placeholders = mix64(np.arange(KIND_MASK + 1, dtype=np.uint64))
        symbols = np.where(kinds == LITERAL, token_hashes, placeholders[kinds])
        values = (token_hashes & ~np.uint64(KIND_MASK)) | kinds
        bounds = np.searchsorted(token_starts, words.bounds)
        return words, verbatim, Tokens(symbols, values, word_bounds, bounds)

    def _kinds(self, characters: Characters, words: Words) -> np.ndarray:
        first_chars = characters.points[words.starts]
        last_chars = characters.points[words.ends - 1]
        kinds = characters.table(_kind_by_initial, np.uint8)[first_chars]
        kinds[(kinds == NAME) & ~characters.table(str.islower, bool)[last_chars]] = (
            LITERAL
        )
        word_idx, lexicon_idx = self._listed.find(words.hashes)
        kinds[word_idx] = self._listed_kinds[lexicon_idx]
        return kinds


def _kind_by_initial(character: str) -> int:
    if character.isdigit():
        return NUMBER
    return NAME if character.isupper() else LITERAL
