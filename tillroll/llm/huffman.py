"""Canonical Huffman codes of limited length for token ids.

Only the code lengths are stored.  Codes are handed out by length and then
by id, so a code read as a binary fraction tells its place in one table:
decoding looks up the next ``LIMIT`` bits and gets the id and how many of
them it used.
"""

from __future__ import annotations

import numpy as np

LIMIT = 20
STRIDE = 128  # ids between two checkpoints


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """The best code lengths up to ``limit`` for ids with these counts (0: no
    code), by the package-merge method."""
    used = np.flatnonzero(counts)
    out = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    merged, levels = single, [np.ones(len(used), dtype=bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        every = np.concatenate([single, pairs])
        order = np.argsort(every, kind="stable")
        merged = every[order]
        levels.append(order < len(used))
    take = 2 * len(used) - 2
    for is_single in reversed(levels):
        singles = int(is_single[:take].sum())
        out[used[:singles]] += 1
        take = 2 * (take - singles)
    return out


class Code:
    """Encodes and decodes arrays of ids with the code of given lengths."""

    def __init__(self, lengths: np.ndarray, limit: int = LIMIT):
        self.limit, self.lengths = limit, lengths.astype(np.int64)
        order = np.flatnonzero(lengths)
        order = order[np.argsort(lengths[order], kind="stable")]
        room = np.int64(1) << (limit - self.lengths[order])
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = (np.cumsum(room) - room) >> (limit - self.lengths[order])
        self.id_at = np.zeros(1 << limit, dtype=np.int32)
        self.id_at[: room.sum()] = np.repeat(order, room)
        self.length_at = self.lengths[self.id_at]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, filled up to whole 32-bit big-endian words,
        and the bit at which every ``STRIDE``-th id starts."""
        length = self.lengths[ids]
        end = np.cumsum(length)
        start = end - length
        bits = self.codes[ids] << (64 - (start & 31) - length).astype(np.uint64)
        word, size = start >> 5, int(end[-1] + 31 >> 5)
        # Codes do not overlap, so adding their bits joins them.
        high = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), size + 1)
        low = np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), size + 1)
        return (high + low)[:size].astype(">u4").tobytes(), start[::STRIDE]

    def decode(self, payload: bytes, checkpoints: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts[i]`` ids from each checkpoint (a bit position) on; all
        stretches are read side by side."""
        words = np.frombuffer(payload, dtype=">u4").astype(np.uint64)
        pairs = (words << np.uint64(32)) | np.append(words[1:], np.uint64(0))
        order = np.argsort(-counts, kind="stable")
        at, left = checkpoints[order].astype(np.int64), counts[order]
        to = (np.cumsum(counts) - counts)[order]
        out = np.empty(int(counts.sum()), dtype=np.int32)
        for step in range(int(left[0]) if len(left) else 0):
            reading = int(np.searchsorted(-left, -step, side="left"))
            at, to = at[:reading], to[:reading]
            ahead = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.limit)
            out[to + step] = self.id_at[ahead]
            at = at + self.length_at[ahead]
        return out
