"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

A pattern must match the whole text. ``**`` matches any characters, ``*`` any characters except ``/``, ``?`` one
character except ``/``, and ``[abc]`` one of the listed characters. A backslash escapes the next character.
"""

import re
from collections.abc import Sequence

import numpy as np

from tracegrid.llm.arrays import lengths_to_offsets, slices

_TOKEN = re.compile(r"\*\*+|\\.|\[[^\]]+\]|.", re.DOTALL)
_MAX_STATE_WORDS_PER_BATCH = 2**16
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


def escape(text: str) -> str:
    """Escape glob metacharacters so that the text matches literally."""
    return re.sub(r"[*?[\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """A Shift-And automaton that packs all patterns into one bit vector of as many 64-bit words as needed.

    A pattern has a start bit and one bit per character to match; a set bit means the pattern has matched up to that
    position. Each input character shifts the state by one and applies its ``advance`` mask. A star is a self-loop on
    the preceding bit, kept by the character's ``stay`` mask. Advance masks exclude start bits, so state never carries
    over from one pattern into the next.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        alphabet = sorted(set("/".join(["", "", *patterns])))
        # Characters that appear in no pattern map to mask row 0. The last entry covers all higher code points.
        self._rows = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self._rows[[ord(character) for character in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        all_rows = np.arange(len(alphabet) + 1)
        non_slash_rows = all_rows[all_rows != self._rows[ord("/")]]

        parsed = [_TOKEN.findall(pattern) for pattern in patterns]
        bit_offsets = lengths_to_offsets(
            [1 + sum(token[0] != "*" for token in tokens) for tokens in parsed]
        )
        num_words = int(bit_offsets[-1]) // 64 + 1
        self._advance, self._stay = np.zeros((2, len(all_rows), num_words), np.uint64)
        for bit, tokens in zip(bit_offsets.tolist(), parsed):
            for token in tokens:
                if token[0] == "*":
                    self._stay[
                        non_slash_rows if token == "*" else all_rows, bit // 64
                    ] |= np.uint64(1 << bit % 64)
                    continue
                bit += 1
                char_class = token[1:-1] if len(token) > 2 else token[-1]
                rows = (
                    non_slash_rows
                    if token == "?"
                    else self._rows[[ord(character) for character in char_class]]
                )
                self._advance[rows, bit // 64] |= np.uint64(1 << bit % 64)
        self._final_bits = bit_offsets[1:] - 1
        self._start, self._final = self._mask(bit_offsets[:-1]), self._mask(
            self._final_bits
        )

    def _mask(self, bits: np.ndarray) -> np.ndarray:
        mask = np.zeros(self._advance.shape[1], np.uint64)
        np.bitwise_or.at(mask, bits // 64, _ONE << (bits % 64).astype(np.uint64))
        return mask

    @property
    def nbytes(self) -> int:
        """The size of the masks and the character lookup table, in bytes."""
        return self._advance.nbytes + self._stay.nbytes + self._rows.nbytes

    def _run(
        self, characters: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan a batch of texts in lockstep and return their final states. Texts must be sorted longest first."""
        states = np.tile(self._start, (len(offsets), 1))
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            state = states[:num_active]
            character = characters[offsets[:num_active] + step]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP_BIT
            state &= self._stay[character]
            state |= shifted & self._advance[character]
        return states

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        lengths = np.array([len(text) for text in texts], np.int64)
        characters = self._rows.take(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<i4"), mode="clip"
        )
        offsets = lengths_to_offsets(lengths)
        length_order = np.argsort(-lengths)
        pattern_idx = np.full(len(texts), -1)
        for batch in slices(
            len(texts), max(_MAX_STATE_WORDS_PER_BATCH // len(self._start), 1)
        ):
            text_idx = length_order[batch]
            matched = (
                self._run(characters, offsets[text_idx], lengths[text_idx])
                & self._final
            )
            word_idx = (matched != 0).argmax(axis=1)
            bits = matched[np.arange(len(text_idx)), word_idx]
            lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - _ONE))
            pattern_idx[text_idx] = np.where(
                bits != 0, np.searchsorted(self._final_bits, lowest_set_bit), -1
            )
        return pattern_idx
