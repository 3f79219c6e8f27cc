"""Pack tokenised documents into training sequences of several context sizes.

Every task tokenises its own documents and packs them in one pass, so no token
is shuffled. A document is routed to the smallest context size that holds it
(longer ones first fill whole windows of the largest size). A window starts
with a document of its own size; the gap behind it is filled with documents of
shorter sizes, the last of them cut to fit. Full windows need no padding.
Finished sequences go to the lightest open training step, so the steps of a
task carry nearly the same number of tokens.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.common import load_tokenizer, segments, text_of

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "window int, step_id long, ids binary"
)

#: Control characters that Python's split() drops and tokenizers keep.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

#: Characters a cached word may have on average, so that text without spaces can't fill the memory.
WORD_LENGTH = 12

_known: dict[str, dict[str, bytes]] = {}
_tokenizers: dict[str, object] = {}


class Encoder:
    """Token ids of a text as little-endian 32-bit integers, word by word from a bounded cache.

    For tokenizers that drop white space, never merge across it, and keep letters apart from other signs.
    """

    def __init__(self, path: str, cache_size: int):
        if path not in _tokenizers:
            _tokenizers[path] = load_tokenizer(path)
        self.tokenizer, self.known, self.cache_size = _tokenizers[path], _known.setdefault(path, {}), cache_size
        self.n_chars = sum(map(len, self.known))
        self.folds_case = self.ids(["A"]) == self.ids(["a"])

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _SEPARATORS):
            return self.ids([text])[0]
        return b"".join(map(self.words, segments(text)))

    def words(self, text: str) -> bytes:
        words = text.split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            pass  # a word that isn't known yet
        if new := list(set(words).difference(self.known)):
            if len(self.known) > self.cache_size or self.n_chars > WORD_LENGTH * self.cache_size:
                self.known.clear()
                self.n_chars, new = 0, list(set(words))
            self.n_chars += sum(map(len, new))
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, new: list[str]) -> None:
        """Encode new words; letters before a comma or full stop, in either case, only once."""
        known, stems = self.known, {}
        for word in new:
            stem = word[:-1] if word[-1] in ",." else word
            if stem.isascii() and stem.isalpha():
                stems[word] = stem.lower() if self.folds_case else stem
            elif stem != word and stem.lower().isalpha():  # a few letters become a letter and a mark
                stems[word] = stem
        plain = list({",", ".", *(stems.get(w, w) for w in new)}.difference(known))
        known.update(zip(plain, self.ids(plain), strict=True))
        known.update((w, known[s] + known[w[-1]] if w[-1] in ",." else known[s]) for w, s in stems.items())

    def ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in encoded)]


class Packer:
    """Packs pieces (doc_id, start, doc_tokens, ids) into windows; holds about ``pool_tokens`` tokens."""

    def __init__(self, tiers: tuple[int, ...], partition: int, step_tokens: int, open_steps: int):
        self.tiers = sorted(tiers, reverse=True)
        self.pools: dict[int, list[tuple]] = {t: [] for t in self.tiers}
        self.first_id = partition << 33
        self.n_sequences = self.n_steps = self.waiting = 0
        self.step_tokens, self.steps = step_tokens, [0] * open_steps
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        longest, n = self.tiers[0], len(ids) // 4
        whole = n - n % longest
        for start in range(0, whole, longest):
            self.close([(doc_id, start, n, ids[4 * start : 4 * (start + longest)])])
        if n > whole:
            self.route((doc_id, whole, n, ids[4 * whole :]))

    def route(self, piece: tuple) -> None:
        n = len(piece[3]) // 4
        self.pools[min(t for t in self.tiers if t >= n)].append(piece)
        self.waiting += n

    def take(self, tier: int) -> tuple:
        piece = self.pools[tier].pop()
        self.waiting -= len(piece[3]) // 4
        return piece

    def cut(self, piece: tuple, n: int) -> tuple:
        """The first ``n`` tokens; the rest waits for another window."""
        doc_id, start, total, ids = piece
        if len(ids) > 4 * n:
            self.route((doc_id, start + n, total, ids[4 * n :]))
        return doc_id, start, total, ids[: 4 * n]

    def pack(self) -> None:
        """Fill windows, longest size first, until the waiting pieces can't fill another."""
        for pool in self.pools.values():
            pool.sort(key=lambda p: len(p[3]))
        for i, tier in enumerate(self.tiers):
            while self.pools[tier] and self.waiting >= tier:
                window, gap = [self.take(tier)], tier
                gap -= len(window[0][3]) // 4
                for shorter in self.tiers[i:]:
                    while self.pools[shorter] and len(self.pools[shorter][-1][3]) <= 4 * gap:
                        window.append(self.take(shorter))
                        gap -= len(window[-1][3]) // 4
                while gap:
                    source = next(t for t in reversed(self.tiers) if self.pools[t])
                    piece = self.take(source)
                    window.append(self.cut(piece, min(gap, len(piece[3]) // 4)))
                    gap -= len(window[-1][3]) // 4
                self.close(window)

    def finish(self) -> None:
        """Cut what is left into windows whose sizes are powers of two, so the tail needs no padding either."""
        self.pack()
        while self.waiting:
            gap = min(self.tiers[0], 1 << (self.waiting.bit_length() - 1))
            window = []
            while gap:
                piece = self.take(next(t for t in self.tiers if self.pools[t]))
                window.append(self.cut(piece, min(gap, len(piece[3]) // 4)))
                gap -= len(window[-1][3]) // 4
            self.close(window)

    def close(self, window: list[tuple]) -> None:
        size = sum(len(p[3]) for p in window) // 4
        step = self.steps.index(min(self.steps))
        sequence, offset = self.first_id + self.n_sequences, 0
        for doc_id, start, total, ids in window:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, total, sequence, offset, size, self.first_id + self.n_steps + step, ids))
            offset += n
        self.n_sequences += 1
        self.steps[step] += size
        if min(self.steps) >= self.step_tokens:
            self.n_steps += len(self.steps)
            self.steps = [0] * len(self.steps)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiers: tuple[int, ...] = (4096, 2048, 1024, 512),
    pool_tokens: int = 1 << 20,
    step_tokens: int = 1 << 16,
    open_steps: int = 8,
    cache_size: int = 1_500_000,
) -> DataFrame:
    """Pack every document, ended by ``end_id``, into sequences of at most ``tiers[0]`` tokens.

    One row per piece of a document: where it starts in the document and in
    its sequence, the sequence's size (``window``), its training step, and the
    token ids. Each token lies in exactly one piece. All sequences have one of
    the sizes in ``tiers`` (powers of two), but for the last few of each task,
    which have smaller powers of two. A Python worker remembers the ids of up
    to ``cache_size`` words (about 170 bytes each) and then starts anew; that
    changes time and memory, never the result. Null and empty texts give the end id
    alone; repeated rows are packed each; an empty table gives no rows.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer_path, cache_size)
        packer = Packer(tiers, TaskContext.get().partitionId(), step_tokens, open_steps)
        end = np.array([end_id], dtype="<u4").tobytes()
        columns = [c.split()[0] for c in PIECES.split(", ")]

        def rows() -> pd.DataFrame:
            out = pd.DataFrame(packer.rows, columns=columns)
            packer.rows = []
            return out.astype({"doc_id": "Int64"})

        packed = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = encoder.encode(text) + end
                packed += len(ids) // 4
                packer.add(None if doc_id is pd.NA else int(doc_id), ids)
                if packed >= pool_tokens:
                    packed = 0
                    packer.pack()
                    yield rows()
        packer.finish()
        yield rows()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")).mapInPandas(pack, PIECES)
