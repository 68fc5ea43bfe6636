"""Test passages in training texts, found with an FM-index over each shard of the texts.

Texts become sequences of word numbers; words that no test item has cannot be part of a match,
so runs of them shrink to one separator. A shard's sequence is indexed by its
Burrows-Wheeler transform in a wavelet tree. All phrases are searched backwards
at once, and their places are read off sampled suffix positions.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwave.llm.batches import map_texts

#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class WaveletTree:
    """Ranks in a sequence of small numbers: one bit vector a level, zeros before ones below."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            ones = np.zeros(len(bits) + 1, np.int32)
            np.cumsum(bits, out=ones[1:])
            self.levels.append((shift, bits, ones, len(bits) - int(ones[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(at)
        for shift, _, ones, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position, and how often it occurs before."""
        symbol, start = np.zeros_like(at), np.zeros_like(at)
        for _, bits, ones, zeros in self.levels:
            one = bits[at]
            symbol = symbol << 1 | one
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return symbol, at - start


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the length compared; settled suffixes are left alone."""
    n = len(sequence)
    order = np.argsort(sequence, kind="stable")
    new = np.concatenate([[True], np.diff(sequence[order]) != 0])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = 1
    while True:
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(tied):
            return order
        at = order[tied]
        after = at + width
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + second
        resort = np.argsort(key, kind="stable")
        order[tied], key = at[resort], key[resort]
        fresh = np.concatenate([[True], np.diff(key) != 0])
        new[tied] = fresh
        starts = np.maximum.accumulate(np.where(fresh, tied, 0))
        rank[order[tied]] = starts
        width *= 2


class FmIndex:
    """Search in one shard. The sequence's last symbol must be 0 and occur nowhere else."""

    def __init__(self, sequence: np.ndarray, n_symbols: int, sample: int = 16):
        order = suffix_order(sequence)
        self.bwt = WaveletTree(sequence[order - 1], n_symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=n_symbols))])
        self.size = len(sequence)
        self.sampled = order % sample == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def count(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases end at the last column."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, -step]
            low[live] = self.before[symbol] + self.bwt.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.bwt.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: walk back to a sampled one and count the steps."""
        found, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            hit = self.sampled[rows]
            found[open_[hit]] = self.samples[self.sample_rank[rows[hit]]] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol, rank = self.bwt.access(rows)
            rows = self.before[symbol] + rank
            steps += 1
        return found


class PhraseSet:
    """Every window of ``width`` words of the items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[object, str]], width: int):
        split = [(item, words_of(text)) for item, text in items]
        self.ids = {w: i + 2 for i, w in enumerate(dict.fromkeys(w for _, ws in split for w in ws))}  # 0 ends a shard, 1 separates
        owners: dict[tuple, dict] = {}
        for item, ws in split:
            for i in range(max(1, len(ws) - width + 1) if ws else 0):
                owners.setdefault(tuple(self.ids[w] for w in ws[i:i + width]), {})[item] = None
        self.owners = [list(o) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.phrases = np.array([(0,) * (width - len(p)) + p for p in owners], np.int64).reshape(-1, width)
        self.shortest = int(self.lengths.min(initial=width))

    def search(self, texts: list[str | None]) -> list[tuple[int, int, list, list]]:
        """For each text: its words, how many are hit, the items found, and the merged spans of words."""
        numbers, counts = [], []
        get = self.ids.get
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            numbers.append(np.fromiter(map(get, words, repeat(1)), np.int64, len(words)))
        bounds = np.cumsum([0, *(n + 1 for n in counts)])
        sequence = np.ones(int(bounds[-1]), np.int64)
        for begin, row in zip(bounds.tolist(), numbers, strict=False):
            sequence[begin:begin + len(row)] = row
        kept = self._matchable(sequence)
        hits = np.zeros(len(sequence) + 1, np.int64)
        found: dict[int, set] = {}
        if len(kept) and len(self.phrases):
            index = FmIndex(np.append(sequence[kept], 0), len(self.ids) + 2)
            low, high = index.count(self.phrases, self.lengths)
            sizes = high - low
            which = np.repeat(np.arange(len(low)), np.maximum(sizes, 0))
            rows = np.concatenate([np.arange(a, b) for a, b in zip(low[sizes > 0], high[sizes > 0], strict=True)] or [np.array([], np.int64)])
            starts = kept[index.locate(rows)]
            np.add.at(hits, starts, 1)
            np.add.at(hits, starts + self.lengths[which], -1)
            texts_hit = np.searchsorted(bounds, starts, side="right") - 1
            for t, w in np.unique(np.stack([texts_hit, which], 1), axis=0).tolist() if len(starts) else []:
                found.setdefault(t, set()).update(self.owners[w])
        covered = np.cumsum(hits[:-1]) > 0
        out = []
        for t, n in enumerate(counts):
            spans, hit = [], 0
            if t in found:
                own = np.concatenate([[0], covered[bounds[t]:bounds[t] + n], [0]]).astype(np.int8)
                edges = np.diff(own)
                spans = list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True))
                hit = sum(b - a for a, b in spans)
            out.append((n, hit, sorted(found.get(t, ()), key=str), spans))
        return out

    def _matchable(self, sequence: np.ndarray) -> np.ndarray:
        """Positions of words in runs long enough for a phrase, each run with the separator after it."""
        known = np.concatenate([[0], sequence != 1, [0]]).astype(np.int8)
        edges = np.diff(known)
        begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = ends - begins >= self.shortest
        marks = np.zeros(len(sequence) + 2, np.int8)
        marks[begins[long]] += 1
        marks[ends[long] + 1] -= 1
        return np.flatnonzero(np.cumsum(marks[:len(sequence)]) > 0)


FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def find_test_passages(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", carry=("doc_id",), item_id: str = "item_id",
                       item_text: str = "text", width: int = 13, shard_chars: int = 1 << 23,
                       block_chars: int = 1 << 23) -> DataFrame:
    """Where test items occur in every whole text: words, words hit, items and spans to remove.

    Words are runs of letters and digits (any non-ASCII character counts as a letter), A-Z in
    lower case. Spans count words, end exclusive, and are merged where they
    touch or overlap. Null texts and items have no words. Rows are neither dropped
    nor joined. The test items are a stated set: they go to the tasks in blocks of at most
    ``block_chars`` characters (or one longer item), and each shard is searched block by block.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter("text is not null")
    block, size, shared = [], 0, []
    sc = docs.sparkSession.sparkContext
    for row in items.toLocalIterator():
        if block and size + len(row.text) > block_chars:
            shared.append(sc.broadcast(PhraseSet(block, width)))
            block, size = [], 0
        block.append((row.id, row.text))
        size += len(row.text)
    shared.append(sc.broadcast(PhraseSet(block, width)))

    def search(texts):
        found = [phrases.value.search(texts) for phrases in shared]
        merged = found[0] if len(found) == 1 else [_unite(parts) for parts in zip(*found, strict=True)]
        return list(zip(*merged, strict=True))

    return map_texts(docs, lambda: search, FOUND, text_col=text_col, carry=carry, max_chars=shard_chars)


def _unite(parts: tuple) -> tuple:
    """One text's finds from several blocks of items."""
    spans: list = []
    for a, b in sorted(s for part in parts for s in part[3]):
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
        else:
            spans.append((a, b))
    return parts[0][0], sum(b - a for a, b in spans), sorted({i for p in parts for i in p[2]}), spans


def contaminated(hit: str = "n_hit", words: str = "n_words"):
    """Whether a text counts as contaminated: a twentieth of its words or more are hit."""
    return (F.col(hit) > 0) & (20 * F.col(hit) >= F.col(words))
