"""Simple-8b coding of token ids: a selector and several ids in each 64-bit word.

The top 4 bits of a word select how many ids share the other 60. An id of more
than 60 bits is escaped: its word holds its place in a list of wide ids. Ids are
coded in runs of ``RUN``; every run starts a new word and its first word's
place is kept, so runs can be found, and decoded with array operations, alone.
"""

from __future__ import annotations

import numpy as np

#: Ids per word by selector, from 0 on; each gets 60 / count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPED = 15
RUN = 1024


def _word_starts(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's ids begin and how many it takes, the most that fit each time."""
    runs = -(-len(widths) // RUN)
    # Behind each run stand widths that fit nowhere, so no word reaches over its end.
    table = np.full((runs, RUN + 60), 255, np.uint8)
    whole, rest = divmod(len(widths), RUN)
    table[:whole, :RUN] = widths[: whole * RUN].reshape(whole, RUN)
    if rest:
        table[whole, :rest] = widths[whole * RUN :]
    flat = table.ravel()
    best = np.ones(len(flat), np.uint8)
    widest, upto = flat, 1  # over the next `upto` ids
    for count in COUNTS[::-1][1:].tolist():
        while upto < count:
            step = min(upto, count - upto)
            longer = widest.copy()
            np.maximum(widest[:-step], widest[step:], out=longer[:-step])
            widest, upto = longer, upto + step
        best[widest <= 60 // count] = count
    ends = np.arange(runs) * (RUN + 60) + np.minimum(len(widths) - np.arange(runs) * RUN, RUN)
    at, starts = np.arange(runs) * (RUN + 60), np.zeros(len(flat), bool)
    while len(at):
        starts[at] = True
        at = at + best[at]
        left = at < ends
        at, ends = at[left], ends[left]
    found = np.flatnonzero(starts)
    return found - found // (RUN + 60) * 60, best[found]


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, run_starts, wide)`` of unsigned ids: all uint64 but the int32 run starts."""
    ids = np.asarray(ids, np.uint64)
    if not len(ids):
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    escaped = ids >> np.uint64(60) > 0
    widths = np.ones(len(ids), np.uint8)
    limits = sorted({60 // int(c) for c in COUNTS})
    for narrow, wide in zip(limits, limits[1:], strict=False):
        over = ids >= np.uint64(1 << narrow)
        if not over.any():
            break
        widths[over] = wide
    starts, counts = _word_starts(widths)
    words = np.zeros(len(starts), np.uint64)
    for selector, count in enumerate(COUNTS.tolist()):
        own = np.flatnonzero(counts == count)
        if not len(own):
            continue
        packed = np.full(len(own), selector << 60, np.uint64)
        for j in range(count):
            packed |= ids[starts[own] + j] << np.uint64(j * (60 // count))
        words[own] = packed
    wide = ids[escaped]
    if len(wide):
        words[np.searchsorted(starts, np.flatnonzero(escaped))] = np.uint64(ESCAPED << 60) | np.arange(len(wide), dtype=np.uint64)
    return words, np.flatnonzero(starts % RUN == 0).astype(np.int32), wide


def decode(words: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """The ids of whole runs of words, as uint64."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [0, 1])[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector, count in enumerate(COUNTS.tolist()):
        own = np.flatnonzero(selectors == selector)
        if len(own):
            bits = 60 // count
            for j in range(count):
                ids[starts[own] + j] = words[own] >> np.uint64(j * bits) & np.uint64((1 << bits) - 1)
    own = np.flatnonzero(selectors == ESCAPED)
    if len(own):
        ids[starts[own]] = wide[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def decode_range(words: np.ndarray, run_starts: np.ndarray, wide: np.ndarray, first: int, end: int) -> np.ndarray:
    """Ids ``first`` to ``end``, decoding only the runs that hold them."""
    if end <= first:
        return np.zeros(0, np.uint64)
    run, last = first // RUN, -(-end // RUN)
    stop = run_starts[last] if last < len(run_starts) else len(words)
    return decode(words[run_starts[run] : stop], wide)[first - run * RUN : end - run * RUN]
