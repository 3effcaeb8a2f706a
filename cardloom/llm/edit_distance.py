"""Levenshtein distances between lines, in code points."""

import math
from bisect import bisect_left
from itertools import batched

import numpy as np

ANCHOR_LENGTH = 12
_LIMIT_CHECK_INTERVAL = 16


def edit_limit(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance allowed, given the length of each pair's longer line."""
    return (lengths * (1 - min_similarity) + 1e-6).astype(np.int64)


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``limit``."""
    if abs(len(left) - len(right)) > limit:
        return False
    left, right = _strip_common_affixes(left, right)
    if (
        max(len(left), len(right)) <= limit
        or _anchored_edit_upper_bound(left, right) <= limit
    ):
        return True
    return edit_distance(left, right, limit) <= limit


def edit_distance(left: str, right: str, limit: float = math.inf) -> int:
    """Compute the exact Levenshtein distance using the bit-vector algorithm of Myers (1999).

    Once the distance is known to exceed ``limit``, exit early with some value greater than it.
    """
    shorter, longer = sorted((left, right), key=len)
    char_masks = {}
    for pos, char in enumerate(longer):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    # Encode a distance matrix column as bit vectors of +1 (vp) and -1 (vn) vertical deltas.
    full_mask = (1 << len(longer)) - 1
    vp = full_mask
    vn = 0
    remaining = len(shorter)
    distance = len(longer) - len(shorter)
    for chars in batched(shorter, _LIMIT_CHECK_INTERVAL):
        for char in chars:
            xv = char_masks.get(char, 0) | vn
            d0 = ((xv & vp) + vp) ^ vp | xv
            hp = (vn | full_mask ^ (d0 | vp)) << 1 | 1
            vn = hp & d0 & full_mask
            vp = ((vp & d0) << 1 | full_mask ^ (hp | d0)) & full_mask
        # Values on the diagonal ending in the last cell never decrease, so each is a lower bound.
        remaining -= len(chars)
        row_mask = full_mask >> remaining
        distance = (
            len(shorter)
            - remaining
            + (vp & row_mask).bit_count()
            - (vn & row_mask).bit_count()
        )
        if distance > limit:
            break
    return distance


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Remove the common prefix and suffix from both strings."""
    lengths = range(1, min(len(left), len(right)) + 1)
    prefix_len = bisect_left(
        lengths, True, key=lambda length: left[:length] != right[:length]
    )
    lengths = lengths[: len(lengths) - prefix_len]
    suffix_len = bisect_left(
        lengths, True, key=lambda length: left[-length:] != right[-length:]
    )
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _anchored_edit_upper_bound(left: str, right: str) -> int:
    """Compute a fast upper bound on edit distance by splitting recursively at common substrings."""
    for decile in (
        (5, 4, 6, 3, 7) if min(len(left), len(right)) > 2 * ANCHOR_LENGTH else ()
    ):
        split, expected = (len(left) - ANCHOR_LENGTH) * decile // 10, (
            len(right) - ANCHOR_LENGTH
        ) * decile // 10
        anchor = left[split : split + ANCHOR_LENGTH]
        candidates = {
            right.find(anchor, expected),
            right.rfind(anchor, 0, expected + ANCHOR_LENGTH),
        } - {-1}
        if candidates:
            match = min(candidates, key=lambda pos: abs(pos - expected))
            halves = (left[:split], right[:match]), (left[split:], right[match:])
            return sum(
                _anchored_edit_upper_bound(*_strip_common_affixes(*half))
                for half in halves
            )
    return max(len(left), len(right))
