"""Best-fit bin packing with a segment tree over remaining capacity (Ding et al., 2024)."""

from __future__ import annotations


class BestFitPacker:
    """Pack chunks into fixed-capacity bins. Placing the longest first gives best-fit decreasing.

    Leaf r of the tree stores r while some bin has exactly r tokens free, and each internal node
    stores its subtree's maximum. Placement is O(log capacity), regardless of the number of bins.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows_with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the fullest bin that fits it, and return the bin id and offset."""
        if self._most_room[1] >= length:
            free_space = self._tightest_room(length)
            bin_id = self._windows_with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space, bin_id = self._capacity, self._opened
            self._opened += 1
        if remaining := free_space - length:
            self._windows_with_room[remaining].append(bin_id)
            self._refresh(remaining)
        return bin_id, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        value = free_space if self._windows_with_room[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2
