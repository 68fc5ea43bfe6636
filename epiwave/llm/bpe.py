"""Byte-level BPE by replaying the merges over a table of words.

Texts repeat their words, so each distinct piece is encoded once. The pieces of
a block of texts form one table of symbols; an index from the rank of a mergeable
pair to its positions is worked off in rank order, and each merge looks only at
the two neighbours that it touches. Texts are then assembled from the pieces.
"""

from __future__ import annotations

import base64
import functools
import gc
import heapq
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from epiwave.llm.batches import map_texts

#: The split pattern that the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class MergeReplay:
    """Encodes texts with given ranks, without special tokens.

    ``cached`` bounds how many pieces are remembered between blocks, and
    ``block`` how many bytes of new pieces are merged together.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cached: int = 300_000, block: int = 300_000):
        import regex

        self.ranks, self.split, self.cached, self.block = ranks, regex.compile(pattern).findall, cached, block
        self.shift = max(ranks.values()).bit_length() + 1
        self.gap = (1 << self.shift) - 1  # stands between words and pairs with nothing
        self.merged = {ranks[t[:k]] << self.shift | ranks[t[k:]]: r for t, r in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.first = np.full((257, 257), -1, np.int64)
        for a in range(256):
            for b in range(256):
                self.first[a, b] = self.merged.get(int(self.byte_ids[a] << self.shift | self.byte_ids[b]), -1)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        split = [self.split(t or "") for t in texts]
        used = set().union(*split)
        if len(self.words) > self.cached:  # what this block uses as well is worth keeping
            self.words = {w: self.words[w] for w in used & self.words.keys()}
        self._learn(sorted(used - self.words.keys()))
        get = self.words.__getitem__
        return [b"".join(map(get, pieces)) for pieces in split]

    def _learn(self, pieces: list[str]) -> None:
        batch: list[str] = []
        size = 0
        for w in pieces:
            whole = self.ranks.get(raw := w.encode())
            if whole is not None:
                self.words[w] = whole.to_bytes(4, "little")
                continue
            batch.append(w)
            size += len(raw)
            if size > self.block:
                self.words.update(zip(batch, self.replay([x.encode() for x in batch]), strict=True))
                batch, size = [], 0
        self.words.update(zip(batch, self.replay([x.encode() for x in batch]), strict=True))

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Apply every merge in rank order to all words at once."""
        if not words:
            return []
        collecting = gc.isenabled()
        gc.disable()  # no cycles arise here, and looking for them among millions of positions takes long
        try:
            return self._replay(words)
        finally:
            if collecting:
                gc.enable()

    def _replay(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1)  # positions of the gaps after each word; a gap also stands first
        raw = np.full(int(ends[-1]) + 1, 256, np.int64)
        inside = np.ones(len(raw), bool)
        inside[0] = inside[ends] = False
        raw[inside] = np.frombuffer(b"".join(words), np.uint8)
        symbols = np.append(self.byte_ids, self.gap)[raw]
        rank = self.first[raw[:-1], raw[1:]]
        at = np.flatnonzero(rank >= 0)
        at = at[np.argsort(rank[at], kind="stable")]
        present, begins = np.unique(rank[at], return_index=True)
        index = defaultdict(list)
        for r, some in zip(present.tolist(), np.split(at, begins[1:]) if len(at) else [], strict=True):
            index[r] = some.tolist()
        symbol, after, before = symbols.tolist(), list(range(1, len(raw) + 1)), list(range(-1, len(raw) - 1))
        pair, ranks, merged, shift = [*rank.tolist(), -1], present.tolist(), self.merged.get, self.shift
        while ranks:
            r = heapq.heappop(ranks)
            some = index.pop(r)
            some.sort()
            for p in some:
                if pair[p] != r:
                    continue  # a neighbour has changed since
                q, o = after[p], before[p]
                n = after[q]
                symbol[p], symbol[q], pair[q], after[p], before[n] = r, -1, -1, n, p
                pair[o] = new = merged(symbol[o] << shift | r, -1)
                if new >= 0:
                    if new not in index:
                        heapq.heappush(ranks, new)
                    index[new].append(o)
                pair[p] = new = merged(r << shift | symbol[n], -1)
                if new >= 0:
                    if new not in index:
                        heapq.heappush(ranks, new)
                    index[new].append(p)
        symbols = np.array(symbol)
        tokens = (symbols >= 0) & (symbols != self.gap)
        cuts = np.concatenate([[0], np.cumsum(tokens)[ends]]) * 4
        ids, cuts = symbols[tokens].astype("<u4").tobytes(), cuts.tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


@functools.lru_cache(maxsize=2)
def _worker_replay(vocabulary: frozenset, pattern: str) -> MergeReplay:
    """One encoder per vocabulary and worker process, so that later tasks know the pieces of earlier ones."""
    return MergeReplay(dict(vocabulary), pattern)


def _encoder(ranks: dict[bytes, int], pattern: str):
    replay = _worker_replay(frozenset(ranks.items()), pattern)
    return lambda texts: [replay.encode(texts)]


def _decoder(ranks: dict[bytes, int]):
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    get = tokens.__getitem__
    return lambda column: [b"".join(map(get, np.frombuffer(ids or b"", "<u4").tolist())) for ids in column]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], *, text_col: str = "text", carry=("doc_id",),
                 output: str = "token_ids", decoded: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text, as little-endian unsigned 32-bit integers in a binary column.

    Null and empty texts have empty ids; text that looks like a special token is
    encoded as ordinary text. Rows are neither joined nor dropped, so repeated
    rows and ids stay as they are. ``decoded`` names a further column for the bytes that the ids
    decode to, for a check of the round trip; it takes no second pass through Python. The
    vocabulary travels with the job: its size is that of the rank file, whatever the number of texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encode = _encoder(shared.value, pattern)
        if decoded is None:
            return encode
        decode = _decoder(shared.value)

        def both(texts):
            ids, = encode(texts)
            return [ids, decode(ids)]

        return both

    outputs = f"`{output}` binary" + (f", `{decoded}` binary" if decoded else "")
    return map_texts(docs, start, outputs, text_col=text_col, carry=carry, max_chars=1 << 20)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], *, ids_col: str = "token_ids", carry=("doc_id",),
               output: str = "decoded") -> DataFrame:
    """The bytes that token ids stand for, in a binary column; null ids give empty bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def start():
        decode = _decoder(shared.value)
        return lambda column: [decode(column)]

    return map_texts(encoded, start, f"`{output}` binary", text_col=ids_col, carry=carry)
