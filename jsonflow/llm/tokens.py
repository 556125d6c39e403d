"""Token ids and counts of whole texts, looked up piece by piece instead of encoded anew.

A byte-level BPE tokenizer always cuts before a single space that stands between two other
characters, so the ids of a text are the ids of its space-separated pieces in a row. Pieces repeat
a great deal. Their ids come from two tiers: a table of frequent pieces, which is broadcast, and a
cache in each Python worker for what the table lacks; only a piece new to both is encoded. No piece
is ever shuffled.

The frequent pieces are the entries of the tokenizer's own vocabulary that stand for whole words.
The vocabulary was learnt by merging what is frequent, and its size bounds the table whatever the
size of the corpus. Both tiers only save time: counts are those of the ``tokenizers`` library, with
special strings inside texts handled as that library does by default.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from jsonflow.llm.common import documents, map_batches, worker_store

TOKENIZER = "byte_bpe_50k.json"
#: Pieces a worker keeps; beyond that it starts afresh.
CACHED_PIECES = 600_000
#: Texts whose new pieces are encoded together.
TEXTS_AT_ONCE = 500
#: How byte-level BPE tokenizers of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CUT = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACES = re.compile(r"\s |^ | \s| $")


def tokenizer_path() -> str:
    """The default tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself if it is
    printable in Latin-1, else the next free one from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceTable(dict):
    """Ids of pieces, as little-endian unsigned 32-bit integers. The key of a piece that follows a
    space is the piece without it; that of a text's first piece has a space in front."""

    def __init__(self, spec: str):
        super().__init__()
        self.spec = spec
        described = json.loads(spec)
        self.special = [t["content"] for t in described["added_tokens"]]
        splitter, model = described.get("pre_tokenizer") or {}, described["model"]
        self.by_piece = described.get("normalizer") is None and splitter.get("type") == "ByteLevel" and not splitter["add_prefix_space"] and splitter["use_regex"]
        self.frequent: dict[str, bytes] = {}
        self.ranked = None
        merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
        if self.by_piece and all(model["vocab"].get("".join(m)) == 256 + i for i, m in enumerate(merges)):
            # Ids in the order of the merges are ranks, which tiktoken encodes several times faster.
            of = byte_of_character()
            ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
            self.ranked = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's tokenizer, read only when needed, as it takes tens of megabytes."""
        return Tokenizer.from_str(self.spec)

    @cached_property
    def opens_word(self) -> np.ndarray:
        return np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(self.tokenizer.get_vocab_size())])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, encoded at once."""
        if self.ranked and not any(s in text for s in self.special):
            try:
                return self.ranked.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # a run of about a million spaces is too much for its pattern
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.encode(piece[1:] if piece.startswith(" ") else " " + piece).tobytes()
        return ids

    def learn(self, pieces: set[str]) -> None:
        """Add the pieces that neither tier has. Each starts with a space and has no other, so one call
        encodes them all, and the tokens that start with a space tell where each begins."""
        if len(self) + len(pieces) > CACHED_PIECES:
            self.clear()
        new = pieces - self.keys()
        self.update((p, self.frequent[p]) for p in new & self.frequent.keys())
        new = [p for p in new - self.keys() if p and " " not in p and not p[0].isspace() and not p[-1].isspace()]
        if new:
            ids = self.encode(" " + " ".join(new))
            starts = np.flatnonzero(self.opens_word[ids])
            ends, ids = [*(4 * starts[1:]).tolist(), 4 * len(ids)], ids.tobytes()
            self.update((p, ids[a:b]) for p, a, b in zip(new, (4 * starts).tolist(), ends, strict=True))

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of whole texts, four bytes each."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            block = [self.pieces(text or "") for text in texts[at : at + TEXTS_AT_ONCE]]
            self.learn(set().union(*(p for p in block if isinstance(p, list))))
            for pieces in block:
                yield b"".join(map(self.__getitem__, pieces)) if isinstance(pieces, list) else pieces

    def pieces(self, text: str) -> list[str] | bytes:
        """The keys of a text's pieces, or its ids where a text can't be cut."""
        if not self.by_piece or any(s in text for s in self.special):
            return self.encode(text).tobytes()
        pieces = CUT.split(text) if OTHER_SPACES.search(text) else text.split(" ")
        pieces[0] = " " + pieces[0]
        return pieces


def frequent_pieces(spec: str) -> dict[str, bytes]:
    """Ids of the vocabulary's entries that are a space and a word."""
    table = PieceTable(spec)
    if not table.by_piece:
        return {}
    words = (table.tokenizer.decode([i], skip_special_tokens=False) for i in range(table.tokenizer.get_vocab_size()))
    return {w[1:]: table.encode(w).tobytes() for w in words if CUT.match("." + w[:2], 1) and len(w.split()) == 1 and "�" not in w}


def piece_table_on_workers(spark: SparkSession, path: str, by_piece: bool = True):
    """A function that gives a worker its :class:`PieceTable` for the tokenizer file ``path``. Frequent
    pieces are sent only if texts will be looked up ``by_piece``."""
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    sent = spark.sparkContext.broadcast((spec, frequent_pieces(spec) if by_piece else {}))

    def table() -> PieceTable:
        kept = worker_store("piece tables")
        spec, frequent = sent.value
        key = hash(spec)
        if key not in kept:
            kept[key] = PieceTable(spec)
        kept[key].frequent = frequent
        return kept[key]

    return table


def count_tokens(texts: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``, which
    is true beyond ``limit`` tokens. A null text counts as empty: no bytes, no tokens. Rows that
    repeat are counted each; columns other than ``doc_id`` and ``text`` are left out.
    """
    table = piece_table_on_workers(texts.sparkSession, path)

    def count(batch: pa.RecordBatch) -> dict:
        values = batch.column("text").to_pylist()
        tokens = np.array([len(ids) // 4 for ids in table().ids(values)], "int64")
        return {"doc_id": batch.column("doc_id"), "n_bytes": [len((v or "").encode()) for v in values], "n_tokens": tokens, "over_limit": tokens > limit}

    return map_batches(texts.select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, to budget training steps and find those beyond a context window."""
    return count_tokens(documents(spark, tables_dir), tokenizer_path())
