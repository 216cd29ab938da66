"""Suffix order of a text by induced sorting, and the repeats that it shows.

Suffixes smaller than their right neighbour that follow a larger one are the anchors.
Their order is found first; the order of all others follows from it in two passes, one
up and one down the alphabet, in which every suffix sends its left neighbour to that
neighbour's first byte. The suffixes on their way lie in priority queues that overflow
to disk; in memory stay the text, two flags for each byte and the anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rollwise.llm.spill import RadixQueue


def rising(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the end of the text is smallest."""
    change = np.flatnonzero(text[1:] != text[:-1])
    up = np.zeros(len(text), bool)
    if len(change):
        lengths = np.diff(np.concatenate([[-1], change]))
        up[: change[-1] + 1] = np.repeat(text[change] < text[change + 1], lengths)
    return up


def induce(text: np.ndarray, up: np.ndarray, anchors: np.ndarray, folder: str, limit: int) -> Iterator[np.ndarray]:
    """All suffixes in order, given the anchors in order; in stretches."""
    falling, ordered, rest = (RadixQueue(folder, limit // 3) for _ in range(3))
    ends = np.cumsum(np.bincount(text[anchors], minlength=256))
    falling.put(int(text[-1]), np.array([len(text) - 1], np.int32))
    for c in range(256):
        for part in falling.take(c):
            ordered.put(c, part)
            left = part[part > 0] - 1
            left = left[~up[left]]
            falling.put_each(text[left], left)
        seeds = anchors[ends[c - 1] if c else 0 : ends[c]]
        falling.put_each(text[seeds - 1], seeds - 1)
    done: list[list[np.ndarray]] = [[] for _ in range(256)]
    final = RadixQueue(folder, limit // 3)
    for c in reversed(range(256)):
        for part in rest.take(c):
            final.put(c, part)
            left = part[part > 0] - 1
            left = left[up[left]]
            rest.put_each(text[left], left)
        for part in ordered.take(c, backwards=True):
            done[c].append(part)
            left = part[part > 0] - 1
            left = left[up[left]]
            rest.put_each(text[left], left)
    for c in range(256):
        yield from (part[::-1] for part in reversed(done[c]))
        done[c].clear()
        yield from final.take(c, backwards=True)


def anchor_order(text: np.ndarray, up: np.ndarray, depth: int, folder: str, limit: int) -> np.ndarray:
    """The anchors ordered by at least ``depth`` bytes.

    One induction orders the stretches from anchor to anchor, which get their ranks as
    names. The string of names is then ordered by pairs of names, pairs of pairs and so on.
    """
    anchors = (np.flatnonzero(up[1:] & ~up[:-1]) + 1).astype(np.int32)
    if len(anchors) < 2:
        return anchors
    mark = np.zeros(len(text), bool)
    mark[anchors] = True
    by_byte = anchors[np.argsort(text[anchors], kind="stable")]
    order = np.concatenate([p[mark[p]] for p in induce(text, up, by_byte, folder, limit)])
    number = np.zeros(len(text), np.int32)
    number[anchors] = np.arange(len(anchors))
    place = number[order]
    size = np.append(np.diff(anchors) + 1, len(text) - anchors[-1])[place]
    new = size[1:] != size[:-1]
    new |= (place[1:] == len(anchors) - 1) | (place[:-1] == len(anchors) - 1)  # the last one ends with the text
    open_, at = np.flatnonzero(~new), 0
    while len(open_):
        differs = text[order[open_] + at] != text[order[open_ + 1] + at]
        new[open_[differs]] = True
        at += 1
        open_ = open_[~differs]
        open_ = open_[size[open_] > at]
    names = np.empty(len(anchors), np.int64)
    names[place] = np.concatenate([[0], np.cumsum(new)])
    step = 1
    while names.max() + 1 < len(names) and 2 * step < depth:  # anchors are two bytes apart at least
        after = np.zeros(len(names), np.int64)
        after[:-step] = names[step:] + 1
        keys = names * (len(names) + 1) + after
        place = np.argsort(keys)  # equal keys may come in any order
        keys = keys[place]
        names[place] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        step *= 2
    return anchors[np.argsort(names)]


def same_start(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the texts at a and b agree in their first ``length`` bytes; both must have as many."""
    words = np.lib.stride_tricks.as_strided(text[:8].view(np.uint64), (len(text) - 7,), (1,))
    same, left = np.zeros(len(a), bool), np.arange(len(a))
    for offset in [*range(0, length - 8, 8), length - 8]:
        left = left[words[a[left] + offset] == words[b[left] + offset]]
    same[left] = True
    return same


def repeat_groups(text: np.ndarray, wanted: np.ndarray, length: int, folder: str, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Wanted positions whose ``length`` bytes are equal: (positions, group numbers), singletons left out.

    Groups come whole, in stretches of the suffix order.
    """
    up = rising(text)
    held = np.zeros(0, np.int32)
    for part in [*induce(text, up, anchor_order(text, up, length, folder, limit), folder, limit), None]:
        now = held if part is None else np.concatenate([held, part[wanted[part]]])
        if not len(now) or (part is not None and len(now) < 1 << 16):
            held = now
            continue
        new = np.concatenate([[True], ~same_start(text, now[:-1], now[1:], length)])
        keep = len(now) if part is None else int(np.flatnonzero(new)[-1])  # the last group may go on
        now, new, held = now[:keep], new[:keep], now[keep:]
        group = np.cumsum(new) - 1
        many = np.bincount(group, minlength=1)[group] > 1 if len(now) else np.zeros(0, bool)
        yield now[many], group[many]
