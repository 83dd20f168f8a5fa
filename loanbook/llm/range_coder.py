"""Adaptive context-mixing range coder for token ids.

A block of ids is cut into lanes of equal length that advance together, one id
each per step, and learn one model of the block. The model predicts an id three
ways: by how often it came so far (order 0), and as the id that last followed
the one before (order 1) and the two before (order 2). The three are mixed into
one distribution, each weighted by how often predictions of its confidence have
come true, and an arithmetic coder narrows each lane's range accordingly. A
decoder that repeats the same steps finds the same distributions. Blocks share
nothing, so each can be read by itself; a CRC-32 of the ids guards it.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"TIDB"
_TOTAL = 1 << 22  # scale of the order-0 frequencies
_SURE = 7  # highest confidence of a prediction
_SLOTS = 1 << 18  # of the order-2 table
_WORD, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


class _Model:
    """Predictions for the next id of each lane, learned from all lanes so far."""

    def __init__(self, symbols: int, lanes: int) -> None:
        self.seen = np.zeros(symbols, np.int64)
        self.recent: list[np.ndarray] = []
        self.before = [np.full(lanes, symbols), np.full(lanes, symbols)]
        self.tables = [(np.zeros(n, np.int64), np.zeros(n, np.int64)) for n in (symbols + 1, _SLOTS)]
        # For each pair of confidences: how often order 1, order 2 or neither was right.
        self.right = np.tile(np.array([[1.0], [1.0], [2.0]]), (1, (_SURE + 1) ** 2))
        self.refresh()

    def refresh(self) -> None:
        if self.recent:
            self.seen += np.bincount(np.concatenate(self.recent), minlength=len(self.seen))
            self.recent = []
        share = self.seen * (_TOTAL - len(self.seen)) // max(1, int(self.seen.sum()))
        self.sums = np.concatenate([[0], np.cumsum(share + 1)])
        odds = np.minimum(self.right[:2] / self.right[2], 31)
        level = np.arange((_SURE + 1) ** 2)
        odds[0, level % (_SURE + 1) == 0] = 0
        odds[1, level // (_SURE + 1) == 0] = 0
        self.odds = (odds * self.sums[-1]).astype(np.int64)

    def predict(self, lanes: int) -> None:
        """Finds both contexts' predictions for the first ``lanes`` lanes and their weights."""
        last, second = self.before[0][:lanes], self.before[1][:lanes]
        self.slots = (last, (last * 0x9E3779B1 + second * 0x85EBCA77 >> 7) & (_SLOTS - 1))
        (ids1, sure1), (ids2, sure2) = self.tables
        self.guess = ids1[self.slots[0]], ids2[self.slots[1]]
        self.sure = sure1[self.slots[0]], sure2[self.slots[1]]
        self.level = self.sure[1] * (_SURE + 1) + self.sure[0]
        self.mass = self.odds[0][self.level], self.odds[1][self.level]
        self.total = self.sums[-1] + self.mass[0] + self.mass[1]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id within its mixed distribution."""
        start = self.sums[ids]
        width = self.sums[ids + 1] - start
        for guess, mass in zip(self.guess, self.mass):
            start = start + (guess < ids) * mass
            width += (guess == ids) * mass
        return start, width

    def find(self, at: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``at``, for each lane."""
        swap = self.guess[0] > self.guess[1]
        found = np.full(len(at), -1)
        for guess, mass in (
            (np.where(swap, self.guess[1], self.guess[0]), np.where(swap, self.mass[1], self.mass[0])),
            (np.where(swap, self.guess[0], self.guess[1]), np.where(swap, self.mass[0], self.mass[1])),
        ):
            past = at >= self.sums[guess + 1] + mass
            found[~past & (at >= self.sums[guess]) & (found < 0)] = -2
            found = np.where(found == -2, guess, found)
            at = at - past * mass
        rest = np.flatnonzero(found < 0)
        found[rest] = np.searchsorted(self.sums, at[rest], "right") - 1
        return found

    def learn(self, ids: np.ndarray) -> None:
        hits = [guess == ids for guess in self.guess]
        outcome = np.where(hits[1], 1, np.where(hits[0], 0, 2))
        width = (_SURE + 1) ** 2
        self.right += np.bincount(outcome * width + self.level, minlength=3 * width).reshape(3, width)
        for (known, sure), slot, was, hit in zip(self.tables, self.slots, self.sure, hits):
            new = ~hit & (was <= 1)
            known[slot[new]] = ids[new]
            sure[slot] = np.where(hit, np.minimum(was + 1, _SURE), np.maximum(was >> 1, 1))
        self.recent.append(ids)
        self.before[1][: len(ids)] = self.before[0][: len(ids)]
        self.before[0][: len(ids)] = ids


def _renewed(step: int) -> bool:
    return step % 16 == 0 or step & (step - 1) == 0


def _narrow(low: np.ndarray, span: np.ndarray, lanes: int, model: _Model, ids: np.ndarray) -> np.ndarray:
    """Narrows each lane's range to its id; returns the lanes whose upper half is settled."""
    start, width = model.interval(ids)
    unit = span[:lanes] // model.total.astype(np.uint64)
    low[:lanes] += unit * start.astype(np.uint64)
    span[:lanes] = unit * width.astype(np.uint64)
    ready = np.flatnonzero(span[:lanes] <= _LOW)
    at, size = low[ready], span[ready]
    # A small range across a boundary of the upper half is cut off there.
    across = (at ^ (at + size - np.uint64(1))) > _LOW
    span[ready] = np.where(across, (~at & _LOW) + np.uint64(1), size) << _WORD
    return ready


def encode(ids: np.ndarray, symbols: int) -> bytes:
    """One block of ids below ``symbols`` as bytes; the block may be empty."""
    ids = np.asarray(ids).astype(np.int64)
    steps = max(1, -(-len(ids) // max(1, min(LANES, len(ids) // 64))))
    lanes = -(-len(ids) // steps)
    model = _Model(symbols, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    who, what = [], []
    for step in range(steps if lanes else 0):
        now = ids[step::steps]
        if _renewed(step):
            model.refresh()
        model.predict(len(now))
        ready = _narrow(low, span, len(now), model, now)
        who.append(ready)
        what.append(low[ready] >> _WORD)
        low[ready] <<= _WORD
        model.learn(now)
    every = np.arange(lanes)
    who, what = np.concatenate([*who, every, every]), np.concatenate([*what, low >> _WORD, low & _LOW])
    words = what[np.argsort(who, kind="stable")].astype("<u4")
    head = _HEADER.pack(_MAGIC, symbols, len(ids), len(words), zlib.crc32(ids.astype("<u4")))
    return head + np.bincount(who.astype(np.int64), minlength=lanes).astype("<u4").tobytes() + words.tobytes()


def decode(data: bytes) -> np.ndarray:
    """The ids of a block, as 32-bit unsigned integers; a damaged block raises ValueError."""
    magic, symbols, count, size, check = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    steps = max(1, -(-count // max(1, min(LANES, count // 64))))
    lanes = -(-count // steps)
    sizes = np.frombuffer(data, "<u4", lanes, _HEADER.size).astype(np.int64)
    words = np.frombuffer(data, "<u4", size, _HEADER.size + 4 * lanes).astype(np.uint64)
    if sizes.sum() != size:
        raise ValueError("a block of token ids is damaged")
    model = _Model(symbols, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    at = np.cumsum(sizes) - sizes
    code = words[at] << _WORD | words[at + 1] if lanes else low
    at += 2
    ids = np.zeros(count, np.int64)
    for step in range(steps if lanes else 0):
        now = len(ids[step::steps])
        if _renewed(step):
            model.refresh()
        model.predict(now)
        total = model.total.astype(np.uint64)
        place = (code[:now] - low[:now]) // (span[:now] // total)
        found = model.find(np.minimum(place, total - np.uint64(1)).astype(np.int64))
        ready = _narrow(low, span, now, model, found)
        low[ready] <<= _WORD
        code[ready] = code[ready] << _WORD | words[np.minimum(at[ready], size - 1)]
        at[ready] += 1
        ids[step::steps] = found
        model.learn(found)
    if zlib.crc32(ids.astype("<u4")) != check:
        raise ValueError("a block of token ids is damaged")
    return ids.astype(np.uint32)
