"""How much of two texts is the same, in the same order."""

from __future__ import annotations

import numpy as np


def among(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which elements of ``a`` occur in ``b``, which isn't empty. For short arrays this
    is several times faster than ``numpy.isin``."""
    ranked = np.sort(b)
    return ranked[np.minimum(np.searchsorted(ranked, a), len(b) - 1)] == a


def common_subsequence(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence that pairs only places at most
    ``band`` apart. One integer holds a row of the alignment, a bit for each place in
    ``b`` within the band; a zero bit marks a place where the best length grows.

    Memory grows with the texts and not with their square: rare elements are known by
    their places, and only the up to 1,024 most frequent ones by a bit for each place."""
    places: dict[int, list[int]] = {}
    for j, x in enumerate(b.tolist()):
        places.setdefault(x, []).append(j)
    often = {x: as_bits(at, len(b)) for x, at in places.items() if len(at) > 8 + len(b) // 1024}
    length, low, high, row = 0, 0, 0, 0
    for i, x in enumerate(a.tolist()):
        top = min(len(b), i + band + 1)
        row |= (1 << top - low) - (1 << high - low)
        high = top
        if i - band > low:  # a place leaves the band and won't change any more
            if low == len(b):
                break
            length += 1 - (row & 1)
            row, low = row >> 1, low + 1
        if x in often:
            same = row & often[x] >> low
        elif x in places:
            same = row & sum(1 << j - low for j in places[x] if low <= j < high)
        else:
            continue
        row = (row + same | row - same) & (1 << high - low) - 1
    return length + high - low - row.bit_count()


def as_bits(places: list[int], size: int) -> int:
    flags = np.zeros(size, np.uint8)
    flags[places] = 1
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned elements over all elements of two sequences (the Jaccard similarity, with
    order and repeats), or 0.0 if that is below ``least``. Two sequences that similar
    leave few elements over, so the alignment stays within a narrow band."""
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return 0.0
    needed = int(np.ceil(least * total / (1 + least) - 1e-9))
    if min(len(a), len(b)) < needed:
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head :][::-1] != b[len(b) - short + head :][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    matched = head + tail
    if len(a) and len(b) and matched + min(among(a, b).sum(), among(b, a).sum()) >= needed:
        matched += common_subsequence(a, b, total - 2 * needed)
    return matched / (total - matched) if matched >= needed else 0.0
