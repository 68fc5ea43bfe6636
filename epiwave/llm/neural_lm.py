"""Log-likelihood of whole texts under a gated recurrent language model.

The model reads the most frequent words and one sign for all others. Its softmax is
factored: first the class of the next word, then the word within its class. A word
outside the vocabulary gets the sign's probability times its smoothed share of such words in
the training texts, so every text has a proper probability. Word counts and weights cover all
training texts: weights start from a sample, then tasks learn from their own texts and
are averaged between rounds. Texts and counts meet in blocks: a block of texts is sent the counts of its own words only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from copy import copy
from itertools import repeat
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiwave.llm.batches import bounded_sample, map_texts, reach_workers
from epiwave.session import work_dir

END = b"\n"  # no word has a newline
OTHER = 0  # the number of words outside the vocabulary


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def _shares(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray, bounded: bool, grads: tuple | None):
    """Log of the chosen columns' softmax, and with grads (by weights, by bias) the gradient of its negative by h."""
    logits = h @ weights
    logits += bias
    if not bounded:
        logits -= logits.max(1, keepdims=True)
    at = np.arange(0, logits.size, logits.shape[1]) + chosen
    picked = logits.take(at)
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    out = picked - np.log(total)
    if grads is None:
        return out, None
    logits *= (1 / total)[:, None]
    logits.ravel()[at] -= 1
    by_weights, by_bias = grads
    by_weights += h.T @ logits
    by_bias += np.ones(len(logits), np.float32) @ logits
    return out, logits @ weights.T


class GatedModel:
    """One layer of gated recurrent units over word numbers.

    ``vocabulary`` has the most frequent word first. Classes are runs of it that grow with the rank, so
    that frequent words share theirs with few others and most predictions need few columns.
    """

    def __init__(self, vocabulary: list[bytes], hidden: int = 24, classes: int = 32, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.ids = {w: i + 1 for i, w in enumerate(vocabulary)}
        size, self.hidden = len(vocabulary) + 1, hidden
        self.cuts = np.unique(np.ceil(size * (np.arange(classes + 1) / classes) ** 2).astype(int))  # where classes begin and end
        classes = len(self.cuts) - 1
        self.kind = np.repeat(np.arange(classes, dtype=np.int16), np.diff(self.cuts))
        new = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {"embed": new(size, 3 * hidden), "recur": new(hidden, 3 * hidden), "bias": np.zeros(3 * hidden, np.float32),
                  "class": new(hidden, classes), "class_bias": np.zeros(classes, np.float32),
                  "word": new(hidden, size), "word_bias": np.zeros(size, np.float32)}

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.get, words, repeat(OTHER)), np.int32, len(words))

    def gates(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Update gate, reset gate and new state apart, so that each is one piece of memory: what words add to them, and states.

        Both gates are halved, as their sigmoid is taken by way of the hyperbolic tangent of half the sum.
        """
        halves = np.repeat(np.array([0.5, 0.5, 1], np.float32), self.hidden)
        return [np.ascontiguousarray(x) for x in np.split((self.p["embed"] + self.p["bias"]) * halves, 3, 1)], [
            np.ascontiguousarray(x) for x in np.split(self.p["recur"] * halves, 3, 1)]

    def step(self, h: np.ndarray, previous: np.ndarray, gates: tuple[list[np.ndarray], list[np.ndarray]]) -> tuple[np.ndarray, tuple]:
        """The state after reading one word in each text; h is the state before it."""
        words, states = gates
        update, reset, new = (x.take(previous, 0) for x in words)
        inner = h @ states[2]
        for gate, r in ((update, states[0]), (reset, states[1])):
            gate += h @ r
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
        new += reset * inner
        np.tanh(new, out=new)
        after = new - h
        after *= update
        after += h
        return after, (h, update, reset, new, inner)

    def log_chances(self, h: np.ndarray, target: np.ndarray, grads: dict | None = None):
        """Natural log of the targets' probabilities; with grads, also the gradient of their negative sum by h."""
        p, kind = self.p, self.kind.take(target)
        # States lie between -1 and 1, so with such weights no exponential can overflow.
        bounded = all(np.abs(p[k]).sum(0).max() + p[f"{k}_bias"].max() < 80 for k in ("class", "word"))
        order = np.argsort(kind, kind="stable")  # by class, so each class's rows lie together
        h, kind, target = h.take(order, 0), kind.take(order), target.take(order)
        rows = np.searchsorted(kind, np.arange(len(self.cuts))).tolist()
        chances, back = _shares(h, p["class"], p["class_bias"], kind, bounded, grads and (grads["class"], grads["class_bias"]))
        for a, b, low, high in zip(rows, rows[1:], self.cuts.tolist(), self.cuts[1:].tolist(), strict=False):
            if a < b and high - low > 1:
                own = grads and (grads["word"][:, low:high], grads["word_bias"][low:high])
                within, more = _shares(h[a:b], p["word"][:, low:high], p["word_bias"][low:high], target[a:b] - low, bounded, own)
                chances[a:b] += within
                if grads:
                    back[a:b] += more
        out = np.empty_like(chances)
        out[order] = chances
        if grads is None:
            return out
        back_out = np.empty_like(back)
        back_out[order] = back
        return out, back_out

    def gradients(self, h: np.ndarray, previous: np.ndarray, target: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the texts' negative log-likelihood over one window, by every weight, and the states after it.

        ``previous`` and ``target`` have a row for each text: the words read and those to predict.
        """
        (batch, length), n, end = target.shape, self.hidden, self.ids.get(END, OTHER)
        saved, states, gates = [], [], self.gates()
        for i in range(length):
            fresh = previous[:, i] == end
            if fresh.any():
                h = np.where(fresh[:, None], np.float32(0), h)  # a new text
            h, kept = self.step(h, previous[:, i], gates)
            saved.append(kept)
            states.append(h)
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        _, back = self.log_chances(np.concatenate(states), target.T.ravel(), grads)
        back = back.reshape(length, batch, n)
        later, turned = np.zeros_like(h), [np.ascontiguousarray(r.T) for r in np.split(self.p["recur"], 3, 1)]
        to_update, to_reset, to_new, to_inner = np.empty((4, length, batch, n), np.float32)
        for i in reversed(range(length)):
            before, update, reset, new, inner = saved[i]
            d = back[i]
            d += later
            rest = 1 - update
            later = d * rest
            d *= update
            np.multiply(d, (new - before) * rest, out=to_update[i])
            np.multiply(d, 1 - new * new, out=to_new[i])
            np.multiply(to_new[i], reset, out=to_inner[i])
            np.multiply(to_inner[i], inner * (1 - reset), out=to_reset[i])
            later += to_update[i] @ turned[0]
            later += to_reset[i] @ turned[1]
            later += to_inner[i] @ turned[2]
            fresh = previous[:, i] == end
            if fresh.any():
                later[fresh] = 0
        flat = lambda x: x.reshape(-1, n)
        before = np.concatenate([x[0] for x in saved])
        grads["recur"] += np.concatenate([before.T @ flat(x) for x in (to_update, to_reset, to_inner)], 1)
        words = previous.T.ravel()
        order = np.argsort(words.astype(np.uint16) if len(self.ids) < 65535 else words, kind="stable")
        kinds, first = np.unique(words[order], return_index=True)
        for k, x in enumerate((to_update, to_reset, to_new)):
            grads["embed"][kinds, k * n:(k + 1) * n] = np.add.reduceat(flat(x).take(order, 0), first, axis=0)
        grads["bias"] += grads["embed"].sum(0)
        return grads, h

    def fit(self, rows: list[np.ndarray], *, batch: int = 64, window: int = 24, updates: int | None = 1200, passes: int = 12,
            rate: float = 0.01, steady: bool = False) -> None:
        """Truncated backpropagation: texts run on in ``batch`` rows, states carry over windows, gradients don't.

        Few texts are read ``passes`` times at most, so that they aren't learnt by heart. Without a number of
        ``updates`` all texts are read that often. The rate falls to 0 in the second half unless it is ``steady``.
        """
        # One more word outside the vocabulary, as texts without any would make such words all but impossible.
        stream = np.concatenate([*rows, np.array([OTHER], np.int32)])
        batch = min(batch, max(1, len(stream) // (40 * window)))
        per = ceil(len(stream) / batch)
        whole = passes * ceil(per / window)
        updates = whole if updates is None else min(updates, whole)
        stream = np.resize(stream, (batch, per))  # the last row is filled up from the start
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        h, at = np.zeros((batch, self.hidden), np.float32), 0
        end = self.ids.get(END, OTHER)
        for t in range(1, updates + 1):
            if at >= per:
                at, h = 0, np.zeros_like(h)
            length = min(window, per - at)
            target = stream[:, at:at + length]
            previous = np.concatenate([stream[:, at - 1:at] if at else np.full((batch, 1), end), target[:, :-1]], 1)
            grads, h = self.gradients(h, previous, target)
            for k, g in grads.items():
                g /= batch * length
                m, v = moments[k]
                m *= 0.9
                m += 0.1 * g
                v *= 0.99
                g *= g
                g *= 0.01
                v += g
                np.sqrt(np.divide(v, 1 - 0.99 ** t, out=g), out=g)
                g += 1e-6
                np.divide(m, g, out=g)
                g *= rate * (1 if steady else min(1, 2 - 2 * t / updates)) / (1 - 0.9 ** t)
                self.p[k] -= g
            at += length

    def score(self, rows: list[np.ndarray], window: int = 16384, together: int = 1024) -> np.ndarray:
        """Natural log-likelihood of each row of word numbers, its state carried from the first word to the last.

        ``together`` texts of similar length are read side by side, and their states turned into chances
        ``window`` words at a time: few enough to stay in the processor's cache.
        """
        out = np.zeros(len(rows))
        order = np.argsort([-len(r) for r in rows], kind="stable")
        gates, end = self.gates(), self.ids.get(END, OTHER)
        for begin in range(0, len(rows), together):
            own = order[begin:begin + together].tolist()
            lengths = np.array([len(rows[i]) for i in own])
            live = len(own) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")  # texts with a word at each place
            starts = np.cumsum(live) - live
            # All first words, then all second words, and so on; texts that have ended leave no gap.
            target, chances = np.empty(lengths.sum(), np.int32), np.empty(lengths.sum(), np.float32)
            for j, i in enumerate(own):
                target[starts[:len(rows[i])] + j] = rows[i]
            h, last, states, done = np.zeros((len(own), self.hidden), np.float32), np.full(len(own), end), [], 0
            for a, n in zip(starts.tolist(), live.tolist(), strict=True):
                h, _ = self.step(h[:n], last[:n], gates)
                last = target[a:a + n]
                states.append(h)
                if a + n - done >= window or a + n == len(target):
                    chances[done:a + n] = self.log_chances(np.concatenate(states), target[done:a + n])
                    states, done = [], a + n
            for j, i in enumerate(own):
                out[i] = chances[starts[:len(rows[i])] + j].sum(dtype=float)
        return out


def blocks_of(docs: DataFrame, block_bytes: int, *, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The block of each row, of about ``block_bytes`` of text each.

    Whole-number ids near each other share a block. A file mostly holds such ids, so its task adds up
    the words of few blocks. Scattered ids and others are dealt evenly.
    """
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text_col))).first()
    blocks = max(1, ceil((size or 0) / block_bytes))
    each, key = max(1, ceil(rows / blocks)), F.col(id_col)
    near = F.floor(key / each) if isinstance(docs.schema[id_col].dataType, T.IntegralType) else F.xxhash64(key)
    return F.coalesce(F.pmod(near, F.lit(blocks)), F.lit(0)).cast("int")


def count_words(texts: DataFrame) -> DataFrame:
    """(block, word, n, first): how often each word of a block's texts occurs in all training texts; ``first`` marks one row a word.

    ``texts`` has the columns block, text and learn. A task adds up the words of its texts by block first. Each word then
    meets its partial counts once, one for each block, however frequent it is.
    """
    reach_workers(texts.sparkSession)

    def count(frames):
        counts: dict[int, Counter] = {}
        size = 0
        for frame in frames:
            for block, text, learn in zip(*(c.to_pylist() for c in frame.columns), strict=True):
                words = words_of(text)
                own = counts.setdefault(block, Counter())
                own.update(words) if learn else own.update(dict.fromkeys(words, 0))
                size += len(words)
                if size > 3_000_000:
                    yield from flush(counts)
                    counts, size = {}, 0
        yield from flush(counts)

    def flush(counts):
        for block, own in counts.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block] * len(own), pa.int32()), "word": pa.array(own.keys(), pa.binary()),
                                              "part": pa.array(own.values(), pa.int64())})

    parts = texts.select("block", "text", "learn").mapInArrow(count, "block int, word binary, part long")
    # Dealt by word alone, both the sums by block and those over all blocks find their rows in place after one shuffle.
    by_block, word = parts.repartition("word").groupBy("word", "block").agg(F.sum("part").alias("part")), Window.partitionBy("word")
    return by_block.select("block", "word", F.sum("part").over(word).alias("n"), (F.min("block").over(word) == F.col("block")).alias("first"))


def _average(parts: Iterable[tuple[int, bytes]]) -> tuple[int, np.ndarray | None]:
    """The number of words learnt from, and the mean of the weights by that number."""
    total, mean = 0, None
    for n, raw in parts:
        weights = np.frombuffer(raw, np.float32)
        total += n
        mean = weights.copy() if mean is None else mean + (weights - mean) * np.float32(n / total)
    return total, mean


def learn_from_all(model: GatedModel, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rounds: int = 4, rate: float = 0.0056,
                   chunk: int = 1_500_000) -> None:
    """Improve the model's weights on every text, each read once in one of the rounds.

    In a round, every task goes on from the same weights with its own texts, and the results are
    averaged: first in a few tasks, so that the driver receives few sets of weights however many tasks there are.
    """
    spark = docs.sparkSession
    reach_workers(spark)
    part = "part int, n long, weights binary"

    def learn(frames):
        own = copy(shared.value)  # workers keep the shared one for their next task
        own.p = {k: v.copy() for k, v in own.p.items()}
        rows, size, total = [], 0, 0
        for frame in frames:
            for text in frame.column(0):
                rows.append(own.numbers(words_of(text.as_py())))
                size += len(rows[-1])
                if size >= chunk:
                    own.fit(rows, batch=512, updates=None, passes=1, rate=step, steady=True)
                    rows, size, total = [], 0, total + size
        if rows:
            own.fit(rows, batch=512, updates=None, passes=1, rate=step, steady=True)
        if total + size:
            yield packed(TaskContext.get().partitionId(), total + size, np.concatenate([v.ravel() for v in own.p.values()]))

    def packed(number, n, weights):
        return pa.RecordBatch.from_pydict({"part": pa.array([number], pa.int32()), "n": pa.array([n], pa.int64()),
                                           "weights": pa.array([weights.tobytes()], pa.binary())})

    def merge(frames):
        n, mean = _average((n.as_py(), w.as_py()) for frame in frames for n, w in zip(frame.column(1), frame.column(2), strict=True))
        if n:
            yield packed(TaskContext.get().partitionId(), n, mean)

    for i in range(rounds):
        shared, step = spark.sparkContext.broadcast(model), rate * (rounds - i) / rounds
        now = docs.filter(F.pmod(F.xxhash64(F.col(id_col), F.lit(13)), F.lit(rounds)) == i).select(text_col)
        merged = now.mapInArrow(learn, part).repartition(16, "part").sortWithinPartitions("part").mapInArrow(merge, part).collect()
        n, mean = _average((r.n, r.weights) for r in sorted(merged, key=lambda r: r.part))
        if n:
            cuts = np.cumsum([v.size for v in model.p.values()])[:-1]
            model.p = {k: new.reshape(v.shape) for (k, v), new in zip(model.p.items(), np.split(mean, cuts), strict=True)}
        shared.unpersist()


def fit_language_model(docs: DataFrame, counts: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rows: int = 1500, words: int = 2047) -> GatedModel:
    """Vocabulary from the counts over all training texts; weights begin with about ``rows`` of the texts and go on with all."""
    top = counts.filter("first and n > 0").orderBy(F.desc("n"), "word").limit(words).collect()
    model = GatedModel([bytes(r.word) for r in top])
    numbered = map_texts(bounded_sample(docs, id_col, rows), lambda: lambda texts: [[model.numbers(words_of(t)).tolist() for t in texts]],
                         "numbers array<int>", text_col=text_col, carry=[id_col])
    got = sorted(numbered.toLocalIterator(), key=lambda r: str(r[0]))
    if got:
        model.fit([np.array(r.numbers, np.int32) for r in got])
        learn_from_all(model, docs, id_col=id_col, text_col=text_col)
    return model


SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 10_000_000) -> DataFrame:
    """Log10 probability of every whole text, by the recurrent model and by smoothed word counts.

    ``training`` says which rows to learn from. Null texts count as empty: they consist of their end
    alone. Without training rows every word is unknown. Repeated rows are scored alike. Texts are scored in blocks
    of about ``block_bytes``; a longer text adds to its block.
    """
    spark = docs.sparkSession
    work_dir(spark)
    block = blocks_of(docs, block_bytes, id_col=id_col, text_col=text_col)
    texts = docs.select(block.alias("block"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), training.alias("learn"))
    counts = count_words(texts).checkpoint()
    total, distinct = counts.filter("first").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    model = fit_language_model(texts.filter("learn"), counts, id_col="id")
    vocabulary = spark.sparkContext.broadcast(model)
    rare, rare_kinds = (counts.filter("first and n > 0").filter(~F.col("word").isin([bytearray(w) for w in model.ids]))
                        .agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())
    schema = T.StructType([docs.schema[id_col], *T.StructType.fromDDL(SCORES)])

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        model = vocabulary.value
        words = known.column("word").to_pylist()
        place = dict(zip(words, range(len(words)), strict=True)).__getitem__
        n = known.column("n").to_numpy()
        number = model.numbers(words)
        base = np.log10((n + 1) / (total + distinct + 1))
        # Natural log of a rare word's share of all words outside the vocabulary.
        share = np.where(number == OTHER, np.log((n + 1) / (rare + rare_kinds + 1)), 0.0)
        rows, out = [], {k: [] for k in ("n_tokens", "n_known", "base_score", "other")}
        for text in texts.column("text").to_pylist():
            tokens = words_of(text)
            at = np.fromiter(map(place, tokens), np.int64, len(tokens))  # each word is looked up once
            rows.append(number[at])
            out["n_tokens"].append(len(at))
            out["n_known"].append(int(np.count_nonzero(n[at])))
            out["base_score"].append(float(base[at].sum()))
            out["other"].append(float(share[at].sum()))
        scores = (model.score(rows) + np.array(out.pop("other"))) / log(10)
        return pa.table({id_col: texts.column("id"), "n_tokens": out["n_tokens"], "n_known": out["n_known"],
                         "train_tokens": pa.array([total] * len(rows), pa.int64()), "base_score": out["base_score"], "score": scores})

    return texts.select("block", "id", "text").groupBy("block").cogroup(counts.select("block", "word", "n").groupBy("block")).applyInArrow(score, schema)
