"""Multi-pattern glob matching using the Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

A pattern must match the entire string. `*` matches any characters except `/`, `**` matches any
characters, `?` matches one character except `/`, and `[a-f0-9]` matches one of the listed ASCII
characters. A backslash escapes the next character.
"""

import re
from collections.abc import Sequence

import numpy as np

from hazecast.llm.arrays import Ragged

_GLOB_TOKEN_PATTERN = re.compile(r"\*\*|\[[^\]]+\]|\\?.", re.DOTALL)
_BYTES = np.arange(256)
_UTF8_CONTINUATION = _BYTES >> 6 == 0b10
_NOT_SLASH = _BYTES != ord("/")


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that `text` is matched literally."""
    return re.sub(r"[*?[\\]", r"\\\g<0>", text)


def _parse_character_class(characters: str) -> np.ndarray:
    if not characters.isascii():
        raise ValueError(f"[{characters}] lists a character that is not ASCII")
    mask = np.zeros(256, bool)
    for first, last in re.findall(r"(.)(?:-(.))?", characters, re.DOTALL):
        mask[ord(first) : ord(last or first) + 1] = True
    return mask


def _compile_states(pattern: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compile a pattern into byte masks for each state's incoming transition and self-loop."""
    empty_mask = np.zeros(256, bool)
    transitions = [empty_mask]
    self_loops = [empty_mask]
    for token in _GLOB_TOKEN_PATTERN.findall(pattern):
        if token in ("*", "**"):
            self_loops[-1] = self_loops[-1] | _NOT_SLASH | (token == "**")
        elif token == "?":
            transitions.append(_NOT_SLASH & ~_UTF8_CONTINUATION)
            self_loops.append(_UTF8_CONTINUATION)
        elif len(token) > 2:
            transitions.append(_parse_character_class(token[1:-1]))
            self_loops.append(empty_mask)
        else:
            for byte in token[-1].encode():
                transitions.append(_BYTES == byte)
                self_loops.append(empty_mask)
    return transitions, self_loops


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


class WildcardAutomaton:
    """A bit-parallel NFA that advances the states of all patterns together on each input byte."""

    def __init__(self, patterns: Sequence[str]):
        compiled = [_compile_states(pattern) for pattern in patterns]
        self._ends = np.cumsum(
            [len(transitions) for transitions, _ in compiled], dtype=np.int64
        )
        n_bits = 64 * (1 + self._ends.max(initial=0) // 64)
        transitions, self_loops = np.zeros((2, n_bits, 256), bool)
        is_initial, is_accepting = np.zeros((2, n_bits), bool)
        for (pattern_transitions, pattern_loops), end in zip(compiled, self._ends):
            start = end - len(pattern_transitions)
            transitions[start:end], self_loops[start:end] = (
                pattern_transitions,
                pattern_loops,
            )
            is_initial[start] = is_accepting[end - 1] = True
        self._enters = _pack_bits(transitions.T)
        self._stays = _pack_bits(self_loops.T)
        self._first = _pack_bits(is_initial)
        self._last = _pack_bits(is_accepting)

    @property
    def n_words(self) -> int:
        return len(self._first)

    def first_match(self, strings: Ragged) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none matches."""
        longest_first = np.argsort(-strings.lengths)
        starts = strings.offsets[longest_first]
        lengths = strings.lengths[longest_first]
        states = np.tile(self._first, (len(strings), 1))
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for position, n in enumerate(n_active):
            byte = strings.values[starts[:n] + position]
            active = states[:n]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:n] = shifted & self._enters[byte] | active & self._stays[byte]

        accepted = states[np.argsort(longest_first)] & self._last
        word_idx = np.argmax(accepted != 0, axis=1)
        bits = accepted[np.arange(len(strings)), word_idx]
        state_idx = 64 * word_idx + np.bitwise_count((bits - 1) & ~bits)
        return np.where(bits != 0, np.searchsorted(self._ends, state_idx, "right"), -1)
