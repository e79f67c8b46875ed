"""Words of many texts at once, as arrays of hashes.

Texts are UTF-8 bytes. A word is a run of ASCII letters and digits and of all
non-ASCII characters; A-Z count as a-z. Hashing happens in numpy over the bytes of
whole groups of texts, so no Python object exists for a single word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

GROUP_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_SPACES = b" \t\n\x0b\x0c\r"
_IS_WORD = [chr(b).isalnum() or b > 127 for b in range(256)]
#: Each byte in lower case, and 0 for what parts words.
WORDS = bytes(ord(chr(b).lower()) if b < 128 and _IS_WORD[b] else b if _IS_WORD[b] else 0 for b in range(256))
#: As WORDS, but only white space parts tokens, and runs of punctuation are tokens too.
WORDS_AND_SIGNS = bytes(WORDS[b] or (0 if b < 33 and (b in _SPACES or not b) else b) for b in range(256))
_KIND = np.array([0 if b == 0 else 1 if _IS_WORD[b] else 2 for b in range(256)], np.uint8)


class Tokens(NamedTuple):
    """Tokens of a group of texts: their hashes, where they start and end among the
    group's bytes, the first token of each text (and the end), and where each text starts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.first[text] : self.first[text + 1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def groups(texts: Iterable[str | None], most: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The texts as bytes, null as empty, in groups of about ``most`` bytes, so that the
    arrays made from a group stay small. A longer text is a group of its own."""
    group, n = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and n + len(data) > most:
            yield group
            group, n = [], 0
        group.append(data)
        n += len(data)
    if group:
        yield group


class Hasher:
    """Hashes of stretches of bytes from prefix sums; keeps the powers between groups."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            n = max(2 * GROUP_BYTES, len(data) + 1)
            self.up, self.down = powers(BASE, n), powers(_INVERSE, n)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=out[1:])
        return out

    def stretch(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start to its end; equal bytes give equal hashes."""
        return mix((prefix[end] - prefix[start]) * self.down[start])


def tokenise(group: list[bytes], hasher: Hasher, table: bytes = WORDS) -> Tokens:
    """The tokens of a group of texts."""
    data = np.frombuffer((b"\0".join(group) + b"\0").translate(table), np.uint8)
    lengths = np.fromiter(map(len, group), np.int64, len(group)) + 1
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    kind = _KIND[data]
    edge = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)))  # where a run begins; the last byte is always a break
    starts = edge[kind[edge] > 0]
    ends = np.append(edge, len(data))[np.flatnonzero(kind[edge] > 0) + 1]
    hashes = hasher.stretch(hasher.prefix(data), starts, ends)
    return Tokens(hashes, starts, ends, np.searchsorted(starts, offsets), offsets)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` consecutive words; of all words together where there are fewer."""
    k = min(k, len(words))
    if not k:
        return words
    out = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        out = out * np.uint64(BASE) + words[i : len(words) - k + 1 + i]
    return mix(out)


def word_arrays(texts: Iterable[str | None], hasher: Hasher) -> Iterator[np.ndarray]:
    """The hashed words of each text."""
    for group in groups(texts):
        tokens = tokenise(group, hasher)
        for i in range(len(group)):
            yield tokens.of(i)
