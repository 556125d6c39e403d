"""TF-IDF vectors of hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: A row's terms above zero and their weights.
SparseRow = tuple[np.ndarray, np.ndarray]


def hashed_ngrams(characters: np.ndarray, n: int, size: int) -> np.ndarray:
    """The bucket (0 to ``size`` - 1, a power of two) of every n-gram of a byte array."""
    if len(characters) < n:
        characters = np.pad(characters, (0, n - len(characters)))
    codes = characters[: len(characters) - n + 1].astype("uint64")
    for k in range(1, n):
        codes = (codes << np.uint64(8)) | characters[k : len(characters) - n + 1 + k]
    return (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype("int64")


def term_counts(terms: list[np.ndarray], size: int) -> np.ndarray:
    """One row of dampened term counts for each array of terms."""
    rows = np.empty((len(terms), size), "float32")
    for row, ids in zip(rows, terms):
        row[:] = np.bincount(ids, minlength=size)
    return np.log1p(rows, out=rows)


def inverse_document_frequency(counts: np.ndarray) -> np.ndarray:
    return np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype("float32") + 1


def sparse_unit_rows(terms: Iterable[np.ndarray], size: int) -> tuple[list[SparseRow], np.ndarray]:
    """A TF-IDF vector of length one for each array of terms, and the inverse document frequencies.
    Only terms above zero are kept, so memory follows the texts and not ``size``."""
    rows = []
    for ids in terms:
        found, counts = np.unique(ids, return_counts=True)
        rows.append((found.astype("int32"), np.log1p(counts, dtype="float32")))
    seen = sum((np.bincount(ids, minlength=size) for ids, _ in rows), np.zeros(size, "int64"))
    idf = np.log((1 + len(rows)) / (1 + seen)).astype("float32") + 1
    for ids, weights in rows:
        weights *= idf[ids]
        weights /= max(np.sqrt(weights @ weights), 1e-9)
    return rows, idf


def dense_blocks(rows: list[SparseRow], size: int) -> Iterator[np.ndarray]:
    """Sparse rows as matrices of up to 256 rows."""
    for at in range(0, len(rows), 256):
        block = np.zeros((len(rows[at : at + 256]), size), "float32")
        for row, (ids, weights) in zip(block, rows[at : at + 256]):
            row[ids] = weights
        yield block


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled, in place, to length one; rows of zeros stay."""
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
    return rows
