"""Patience diff: align two sequences on the items that occur exactly once in both."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise

# A run of matching items: (start in the old sequence, start in the new sequence, length).
Block = tuple[int, int, int]


def common_blocks(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Block]:
    """Return the matching blocks of two sequences, in order.

    Match the common prefix and suffix first, then the longest common subsequence of unique items
    between them, and repeat on the remaining gaps.
    """
    matches, gaps = [], [(0, len(old), 0, len(new))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and old[i] == new[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and old[i_end - 1] == new[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        old_unique, new_unique = _unique_positions(old, i, i_end), _unique_positions(
            new, j, j_end
        )
        anchors = _longest_increasing_subsequence(
            [
                (pos, new_unique[item])
                for item, pos in old_unique.items()
                if item in new_unique
            ]
        )
        if anchors:
            matches += anchors
            boundaries = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [(a + 1, c, b + 1, d) for (a, b), (c, d) in pairwise(boundaries)]

    runs = groupby(
        enumerate(sorted(matches)), lambda x: (x[1][0] - x[0], x[1][1] - x[0])
    )
    return [(*run[0][1], len(run)) for run in (list(group) for _, group in runs)]


def moved_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable], aligned: Sequence[Block]
) -> list[Block]:
    """Return blocks covering the items of ``new`` that occur in ``old`` but are not ``aligned``.

    An alignment preserves order, so it misses moved or repeated blocks. Each missed item is matched
    to its first occurrence in ``old``, unique items first, and the match is extended in both
    directions. The returned blocks may overlap other blocks. Runs in linear time.
    """
    covered = {
        pos for _, start, length in aligned for pos in range(start, start + length)
    }
    first_positions = {old[pos]: pos for pos in reversed(range(len(old)))}
    blocks = []
    for anchors in (_unique_positions(old, 0, len(old)), first_positions):
        end = 0
        for pos, item in enumerate(new):
            if pos in covered or item not in anchors:
                continue
            start, offset = pos, anchors[item] - pos
            while (
                start > max(end, -offset) and new[start - 1] == old[start - 1 + offset]
            ):
                start -= 1
            end = pos + 1
            while (
                end < min(len(new), len(old) - offset) and new[end] == old[end + offset]
            ):
                end += 1
            blocks.append((start + offset, start, end - start))
            covered.update(range(start, end))
    return blocks


def _unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
