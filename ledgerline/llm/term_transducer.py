"""A sorted vocabulary as a minimal acyclic transducer that gives each term its ordinal.

Terms that share a beginning or an end share states, so the vocabulary takes a
few bytes a term. Every arc carries how many terms sort before those behind
it; summed up along a term's way, these numbers make its place in the order.
"""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np


class Transducer:
    """Looks up many terms at once; ``pack`` and ``unpack`` turn it into bytes and back."""

    FIELDS = ("arcs", "targets", "before", "final", "root")

    def __init__(self, **arrays: np.ndarray):
        # Arcs are sorted numbers: 256 times the state they leave, plus their byte.
        self.arcs, self.targets, self.before, self.final, self.root = (arrays[k] for k in self.FIELDS)

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{k: getattr(self, k) for k in self.FIELDS})
        return out.getvalue()

    @classmethod
    def unpack(cls, packed: bytes) -> Transducer:
        with np.load(io.BytesIO(packed)) as arrays:
            return cls(**arrays)

    def ordinals(self, terms: list[bytes]) -> np.ndarray:
        """The ordinal of each term, -1 for terms that the vocabulary lacks; all take a byte at a time together."""
        sizes = np.fromiter(map(len, terms), np.int64, len(terms))
        raw = np.frombuffer(b"".join(terms), np.uint8).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        out, sums = np.full(len(terms), -1), np.zeros(len(terms), np.int64)
        state, going = np.full(len(terms), int(self.root)), np.arange(len(terms))
        for place in range(int(sizes.max(initial=0)) + 1):
            ended = sizes[going] == place
            there = going[ended]
            out[there] = np.where(self.final[state[there]], sums[there], -1)
            going = going[~ended]
            if not len(going) or not len(self.arcs):
                break
            wanted = state[going] * 256 + raw[starts[going] + place]
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[at] == wanted
            going, at = going[found], at[found]
            state[going] = self.targets[at]
            sums[going] += self.before[at]
        return out


def build(terms: Iterable[bytes]) -> Transducer:
    """The minimal transducer of distinct terms that come in byte order.

    Only the states along the latest term are open. A state that no later term
    can reach is closed: if an equal one is known it is dropped for that one.
    """
    arcs, targets, before, final, sizes = [], [], [], [], []
    known: dict[tuple, int] = {}
    ends, ways = [False], [[]]  # of the open states: whether a term ends there, and their closed arcs
    last = b""

    def close() -> int:
        end, out = ends.pop(), tuple(ways.pop())
        state = known.setdefault((end, out), len(final))
        if state == len(final):
            size = int(end)
            for byte, target in out:
                arcs.append(state * 256 + byte)
                targets.append(target)
                before.append(size)
                size += sizes[target]
            final.append(end)
            sizes.append(size)
        return state

    for term in terms:
        shared = 0
        while shared < len(last) and last[shared] == term[shared]:
            shared += 1
        for place in range(len(last) - 1, shared - 1, -1):
            state = close()
            ways[-1].append((last[place], state))
        for _ in term[shared:]:
            ends.append(False)
            ways.append([])
        ends[-1] = True
        last = term
    for byte in reversed(last):
        state = close()
        ways[-1].append((byte, state))
    root = close()
    return Transducer(
        arcs=np.array(arcs, np.int64),
        targets=np.array(targets, np.int32),
        before=np.array(before, np.int64),
        final=np.array(final, bool),
        root=np.array(root),
    )
