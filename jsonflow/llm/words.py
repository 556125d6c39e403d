"""Words of a text as numbers, found and hashed for the whole text at once."""

from __future__ import annotations

import numpy as np

#: ASCII white space separates words.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """64-bit hashes of the words of a text, with A-Z as a-z.

    A word's hash is a polynomial in its bytes. Sums over the whole text give all of them in a few
    array operations, which needs the powers of the base up to the longest text seen.
    """

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, "uint64")

    def __call__(self, text: str | None) -> np.ndarray:
        return self.with_endings(text)[0]

    def with_endings(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes, and their last two bytes as 16-bit integers (a single one stands twice)."""
        data = np.frombuffer((text or "").encode().lower(), "uint8")
        if len(data) >= len(self.powers):
            self.powers, self.inverses = (np.full(2 * len(data) + 2, b, "uint64") for b in (BASE, INVERSE))
            for powers in (self.powers, self.inverses):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        inside = np.concatenate([[False], ~SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, "uint64")
        np.cumsum((data.astype("uint64") + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        last = data[ends - 1].astype("uint16")
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts]), last * np.uint16(256) + data[np.maximum(ends - 2, starts)]
