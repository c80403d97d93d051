"""How many pieces of each length share a sequence: a plan made from length counts alone.

Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981):

1. Large lengths are put in order and cut into groups with equal numbers of
   pieces.  Within a group, every length counts as its largest.
2. For the few sizes that remain, configurations (multisets of sizes that fit one
   sequence) are chosen, each filling a sequence as far as possible and starting
   with the largest size left, and each used as often as the counts allow.
3. The actual pieces take the places of their group, which frees the room that
   rounding had wasted.
4. Small pieces fill the free room by best fit, longest first.

Sequences with the same lengths at the same places form runs, so the work depends
on the number of distinct lengths and not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

# Pieces longer than this share of a sequence are large.
LARGE_SHARE = 1 / 8
GROUPS = 64


@dataclass(frozen=True)
class Placement:
    """Pieces ``first`` to ``first + count`` of a length go to consecutive sequences."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


class _Rooms:
    """Runs of equally filled sequences, found by the room that is left in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.sequences = 0

    def add(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if room not in self.runs:
                insort(self.rooms, room)
            self.runs.setdefault(room, []).append((sequence, count))

    def open(self, count: int) -> int:
        first, self.sequences = self.sequences, self.sequences + count
        return first

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return a run with the least room for ``length``: room, sequence, count."""
        i = bisect_left(self.rooms, length)
        if i == len(self.rooms):
            return None
        room = self.rooms[i]
        sequence, count = self.runs[room].pop()
        if not self.runs[room]:
            del self.runs[room], self.rooms[i]
        return room, sequence, count


def group_large(counts: dict[int, int]) -> list[list[tuple[int, int]]]:
    """Cut lengths, longest first, into groups of equally many pieces: (length, count) each."""
    size = max(1, -(-sum(counts.values()) // GROUPS))
    groups: list[list[tuple[int, int]]] = [[]]
    free = size
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not free:
                groups.append([])
                free = size
            taken = min(left, free)
            groups[-1].append((length, taken))
            left, free = left - taken, free - taken
    return [g for g in groups if g]


def fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How often to take each size to fill a sequence best, the largest size left included."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    # Bit s of a reach is set if some choice of the sizes so far adds up to s.
    mask, reaches = (1 << (room + 1)) - 1, [1]
    choices = []
    for i, size in enumerate(sizes):
        for _ in range(min(left[i] - (i == first), room // size)):
            choices.append(i)
            reaches.append(reaches[-1] | (reaches[-1] << size) & mask)
    filled = reaches[-1].bit_length() - 1
    taken = [0] * len(sizes)
    taken[first] = 1
    for i, before in zip(reversed(choices), reversed(reaches[:-1]), strict=True):
        if not before >> filled & 1:
            taken[i] += 1
            filled -= sizes[i]
    return taken


def _place_large(counts: dict[int, int], rooms: _Rooms) -> list[Placement]:
    groups = group_large(counts)
    sizes = [group[0][0] for group in groups]
    left = [sum(n for _, n in group) for group in groups]
    next_of = dict.fromkeys(counts, 0)
    placed = []
    while any(left):
        taken = fullest(sizes, left, rooms.capacity)
        uses = min(n // t for n, t in zip(left, taken, strict=True) if t)
        sequence = rooms.open(uses)
        # Every place of the configuration runs through its group in order, so that
        # the sequences fall into few runs with the same actual lengths.
        runs = [(sequence, uses, 0)]
        for i, times in enumerate(taken):
            left[i] -= uses * times
            for _ in range(times):
                runs = _fill_place(runs, groups[i], next_of, placed)
        for first, count, used in runs:
            rooms.add(rooms.capacity - used, first, count)
    return placed


def _fill_place(
    runs: list[tuple[int, int, int]],
    group: list[tuple[int, int]],
    next_of: dict[int, int],
    placed: list[Placement],
) -> list[tuple[int, int, int]]:
    """Put one piece of the group into each sequence of the runs, which it may split."""
    after = []
    for sequence, count, used in runs:
        while count:
            length, there = group[0]
            n = min(count, there)
            placed.append(Placement(length, next_of[length], n, sequence, used))
            next_of[length] += n
            group[0] = (length, there - n)
            if there == n:
                group.pop(0)
            after.append((sequence, n, used + length))
            sequence, count = sequence + n, count - n
    return after


def _place_small(counts: dict[int, int], rooms: _Rooms) -> list[Placement]:
    placed = []
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            found = rooms.tightest(length)
            if found is None:
                opened = -(-left // (rooms.capacity // length))
                found = rooms.capacity, rooms.open(opened), opened
            room, sequence, count = found
            # The best fit for the next piece is the sequence that has just got one,
            # as long as it has room.
            each = min(room // length, left)
            filled = min(count, left // each)
            for i in range(each):
                at = rooms.capacity - room + i * length
                placed.append(Placement(length, first, filled, sequence, at))
                first += filled
            left -= filled * each
            rooms.add(room - each * length, sequence, filled)
            rooms.add(room, sequence + filled, count - filled)
    return placed


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of each length, 1 to ``capacity``, into sequences."""
    rooms = _Rooms(capacity)
    large = {n: c for n, c in counts.items() if n > capacity * LARGE_SHARE}
    small = {n: c for n, c in counts.items() if n <= capacity * LARGE_SHARE}
    return _place_large(large, rooms) + _place_small(small, rooms)
