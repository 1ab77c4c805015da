"""An exact edit distance threshold check that stays fast for long texts."""

from os.path import commonprefix

import numpy as np

from claimspark.llm.ragged import code_points

_COLUMNS_PER_WINDOW = 256
_CHUNK_LENGTH = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _distance_lower_bound(shorter: str, longer: str) -> float:
    """Compute a lower bound on the edit distance from hashed character trigram counts.

    An edit removes at most three trigrams and adds at most three. Hash collisions can only lower the bound.
    """
    hash_bits = min(len(longer).bit_length() + 2, 20)
    counts = []
    for codes in map(code_points, (shorter, longer)):
        hashes = (
            (codes[:-2] * _HASH_MULTIPLIER + codes[1:-1]) * _HASH_MULTIPLIER + codes[2:]
        ) * _HASH_MULTIPLIER
        counts.append(np.bincount(hashes >> (32 - hash_bits), minlength=1 << hash_bits))
    return np.abs(counts[0] - counts[1]).sum() / 6


def _replacement_cost(left: str, right: str) -> int:
    """Count the edits needed to replace everything between the common prefix and the common suffix."""
    start = len(commonprefix([left, right]))
    return (
        max(len(left), len(right))
        - start
        - len(commonprefix([left[start:][::-1], right[start:][::-1]]))
    )


def _distance_upper_bound(shorter: str, longer: str, max_edits: int) -> int:
    """Compute an upper bound on the edit distance by greedily matching chunks in order and replacing the rest.

    Stops searching for matches once the cost exceeds ``max_edits``.
    """
    edits = short_pos = long_pos = 0
    for start in range(0, len(shorter) - _CHUNK_LENGTH + 1, _CHUNK_LENGTH):
        match_pos = longer.find(
            shorter[start : start + _CHUNK_LENGTH],
            long_pos,
            long_pos + 6 * (start - short_pos + _CHUNK_LENGTH),
        )
        if match_pos >= 0:
            if start > short_pos or match_pos > long_pos:
                edits += _replacement_cost(
                    shorter[short_pos:start], longer[long_pos:match_pos]
                )
            short_pos = start + _CHUNK_LENGTH
            long_pos = match_pos + _CHUNK_LENGTH
        elif edits + start - short_pos > max_edits:
            break
    return edits + _replacement_cost(shorter[short_pos:], longer[long_pos:])


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the character-level Levenshtein distance between two texts is at most ``max_edits``.

    Lower and upper bounds resolve most pairs. The rest use the bit-vector algorithm of Myers (1999), which stores a
    column of the distance matrix as bitmasks of its positive (``vp``) and negative (``vn``) vertical deltas. Only a
    band of rows is computed, since no path within the limit can leave it (Ukkonen, 1985).
    """
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_edits or _distance_lower_bound(shorter, longer) > max_edits:
        return False
    if _distance_upper_bound(shorter, longer, max_edits) <= max_edits:
        return True
    codes = code_points(longer)
    band_margin = (max_edits - length_diff) // 2
    char_masks = {
        c: int.from_bytes(np.packbits(codes == ord(c), bitorder="little"), "little")
        for c in set(shorter)
    }
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(shorter), _COLUMNS_PER_WINDOW):
        columns = shorter[start : start + _COLUMNS_PER_WINDOW]
        rows_dropped = max(0, start - band_margin) - top
        rows_added = (
            min(len(longer), start + len(columns) + length_diff + band_margin) - bottom
        )
        vp |= ((1 << rows_added) - 1) << (bottom - top)
        dropped_mask = (1 << rows_dropped) - 1
        top_distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(columns)
        )
        top, bottom, vp, vn = (
            top + rows_dropped,
            bottom + rows_added,
            vp >> rows_dropped,
            vn >> rows_dropped,
        )
        band_mask = (1 << (bottom - top)) - 1
        match_masks = {c: (char_masks[c] >> top) & band_mask for c in set(columns)}
        for match_mask in map(match_masks.get, columns):
            diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | (band_mask ^ (diagonal_zero | vp))) << 1 | 1
            vp = (
                (vp & diagonal_zero) << 1 | (band_mask ^ (diagonal_zero | hp))
            ) & band_mask
            vn = hp & diagonal_zero & band_mask
        # Exit early if possible: distances never decrease along the diagonal that ends in the last cell.
        diagonal_mask = (1 << (start + len(columns) + length_diff - top)) - 1
        if (
            top_distance
            + (vp & diagonal_mask).bit_count()
            - (vn & diagonal_mask).bit_count()
            > max_edits
        ):
            return False
    return True
