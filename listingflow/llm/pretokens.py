"""Splitting texts into the pre-tokens of byte-level BPE, whole pieces of a corpus at a time.

The split is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

worked out with array operations on character classes, which is several times faster than
matching the pattern token by token.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

from listingflow.llm.sequences import Rolling, mix

_SPACE, _LETTER, _NUMBER, _OTHER, _END = range(5)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kind = np.full(0x110000, _OTHER, dtype=np.uint8)
    # Made from an array: a million single characters would take 80 MB.
    every = np.append(np.arange(0xD800), np.arange(0xE000, 0x110000)).astype("<u4").tobytes().decode("utf-32-le")
    for value, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, every):
            low, high = ord(every[m.start()]), ord(every[m.end() - 1])
            kind[low:high + 1] = value
    return kind


class Pretokens:
    """Pre-tokens of some texts: their distinct strings and which of them stand where."""

    def __init__(self, texts: list[str | None]):
        texts = [t or "" for t in texts]
        self._joined = "\n".join([*texts, ""])
        chars = np.frombuffer(self._joined.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1) - 1
        kind = _classes()[chars]
        kind[ends] = _END
        first = np.ones(len(chars), dtype=bool)
        first[1:] = kind[1:] != kind[:-1]
        first[ends] = True
        # The last white space before a word stands alone, or joins the word if it is a space.
        after = np.flatnonzero((kind[1:] < _END) & (kind[1:] > _SPACE) & (kind[:-1] == _SPACE)) + 1
        first[after - 1] = True
        first[after[chars[after - 1] == 0x20]] = False
        self._contractions(chars, kind, first)
        marks = np.append(np.flatnonzero(first), len(chars))
        real = kind[marks[:-1]] != _END
        start, end = marks[:-1][real], marks[1:][real]
        hashes = Rolling(mix(chars.astype(np.uint64) + np.uint64(1))).of(start, end)
        self.hashes, at, self.codes = np.unique(hashes, return_index=True, return_inverse=True)
        self._start, self._end = start[at], end[at]
        #: Boundaries of each text's pre-tokens in ``codes``.
        self.bounds = np.append(0, np.searchsorted(start, ends))

    @staticmethod
    def _contractions(chars: np.ndarray, kind: np.ndarray, first: np.ndarray) -> None:
        at = np.flatnonzero((chars[:-1] == ord("'")) & first[:-1] & (kind[1:] == _LETTER))
        next1, next2 = chars[at + 1], chars[np.minimum(at + 2, len(chars) - 1)]
        one = np.isin(next1, [ord(c) for c in "stmd"])
        two = np.zeros(len(at), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            two |= (next1 == ord(a)) & (next2 == ord(b))
        for found, length in ((at[one], 2), (at[two], 3)):
            first[found + 1] = False
            rest = found + length
            first[rest[kind[rest] == _LETTER]] = True

    def word(self, code: int) -> str:
        """The distinct pre-token with this code."""
        return self._joined[self._start[code]:self._end[code]]


class WordCache:
    """What a function gives for distinct words, as bytes, kept between pieces of a task.

    The cache starts anew beyond ``limit`` words, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self._encode, self._limit, self._known = encode, limit, {}

    def __call__(self, tokens: Pretokens) -> list[bytes]:
        if len(self._known) > self._limit:
            self._known = {}
        known, keys = self._known, tokens.hashes.tolist()
        new = [i for i, k in enumerate(keys) if k not in known]
        if new:
            known.update(zip([keys[i] for i in new], self._encode([tokens.word(i) for i in new])))
        return [known[k] for k in keys]


def spread(values: list[bytes], codes: np.ndarray, dtype=np.int32) -> tuple[np.ndarray, np.ndarray]:
    """Write out ``values[c]`` for each code; the items and the boundaries of each code's items."""
    size = np.fromiter(map(len, values), dtype=np.int64, count=len(values)) // np.dtype(dtype).itemsize
    items, starts = np.frombuffer(b"".join(values), dtype=dtype), np.cumsum(size) - size
    n = size[codes] if len(codes) else np.zeros(0, dtype=np.int64)
    bounds = np.append(0, np.cumsum(n))
    return items[np.repeat(starts[codes] - bounds[:-1], n) + np.arange(bounds[-1])], bounds


def letters_or_digits(chars: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter or a digit."""
    kind = _classes()[chars]
    return (kind == _LETTER) | (kind == _NUMBER)
