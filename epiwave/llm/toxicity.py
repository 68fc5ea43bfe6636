"""Toxic texts by compression distance: which of two trained dictionaries compresses a passage better.

One zstandard dictionary is trained on toxic texts and one on ordinary texts. Every word is
written as a code of fixed length made from its hash, so a word that a
dictionary knows shortens the output by the same amount, long or short, and all others
cost their full length under both. Runs too long for a word, as in scripts without spaces, have a code for every two characters. The windows of a text are compressed with each dictionary, and the
window that gains most from the toxic one decides, by a threshold calibrated on other texts.
"""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwave.llm.batches import bounded_sample, map_texts
from epiwave.llm.decontaminate import words_of

CODE = 12  # bytes a word
LONGEST = 24  # characters of a word; a longer run has a code for every two characters
WINDOW = 64  # words


class WordCodes(dict):
    """Words to codes, computed once each and forgotten when there are too many."""

    def __missing__(self, word: bytes) -> bytes:
        import xxhash

        if len(self) > 300_000:
            self.clear()
        run = word.decode()
        if len(run) > LONGEST:
            return b"".join([self[run[i:i + 2].encode()] for i in range(0, len(run), 2)])
        self[word] = code = xxhash.xxh3_128_digest(word)[:CODE]
        return code


def encoded(text: str | None, codes: WordCodes) -> bytes:
    return b"".join([codes[w] for w in words_of(text)])


def _dictionary(texts: list[list[bytes]], size: int) -> bytes:
    """A trained dictionary, or the texts themselves if they are too few to train on."""
    import zstandard

    samples = [b"".join(t) for t in texts if t]
    try:
        return zstandard.train_dictionary(size, samples, k=CODE, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(w for t in texts for w in t))[-size:]


class CompressionDistance:
    """Two dictionaries, and the slope and threshold that turn a gain in bytes into a probability."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.dictionaries, self.slope, self.threshold = (ordinary, toxic), 1.0, 8.0

    def gains(self, texts: list[str | None]) -> list[int]:
        """The most bytes by which the toxic dictionary beats the ordinary one in a window; 0 without words."""
        import zstandard

        compress = []
        for raw in self.dictionaries:
            known = zstandard.ZstdCompressionDict(raw)
            known.precompute_compress(level=3)
            compress.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False).compress)
        ordinary, toxic = compress
        codes, step, out = WordCodes(), CODE * WINDOW, []
        for text in texts:
            row = encoded(text, codes)
            windows = [row[i:i + step] for i in range(0, len(row), step)]
            out.append(max([len(ordinary(w)) - len(toxic(w)) for w in windows], default=0))
        return out

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probabilities that the texts are toxic."""
        return (1 / (1 + np.exp(-self.slope * (np.array(self.gains(texts), float) - self.threshold)))).tolist()

    def calibrate(self, texts: list[str], labels: list[int], weight: float = 2.0) -> None:
        """Choose slope and threshold by the likelihood of labelled texts that the dictionaries haven't seen.

        A toxic text missed counts ``weight`` times as much as an ordinary one accused.
        """
        gains, toxic = np.array(self.gains(texts), float), np.array(labels) == 1
        best = np.inf
        for slope in (0.1, 0.2, 0.4, 0.8):
            for threshold in np.arange(0.5, 60):
                margin = slope * (gains - threshold) * np.where(toxic, 1, -1)
                loss = (np.logaddexp(0, -margin) * np.where(toxic, weight, 1)).sum()
                if loss < best:
                    best, self.slope, self.threshold = loss, slope, float(threshold)


def train(samples: list[tuple[str, int]], *, size: int = 8192, contrast: float = 6.0, least: int = 5) -> CompressionDistance:
    """Dictionaries from three quarters of the (text, label) samples, calibration on the rest.

    A class's dictionary learns the words that set it apart: those in at least ``least`` of its texts
    and ``contrast`` times as common there as in the other class. Words
    common to both would fill both dictionaries and cancel out.
    """
    samples = Random(1).sample(samples, len(samples))
    codes = WordCodes()
    rows: tuple[list, list] = ([], [])
    for i, (text, label) in enumerate(samples):
        if i % 4:
            row = encoded(text, codes)
            rows[label == 1].append([row[j:j + CODE] for j in range(0, len(row), CODE)])
    seen = [Counter(w for t in texts for w in set(t)) for texts in rows]
    totals = [max(1, len(texts)) for texts in rows]
    trained = []
    for c in (0, 1):
        typical = {w for w, n in seen[c].items() if n >= least and n / totals[c] > contrast * (seen[1 - c][w] + 1) / totals[1 - c]}
        trained.append(_dictionary([[w for w in t if w in typical] for t in rows[c]], size))
    model = CompressionDistance(*trained)
    kept = samples[::4]
    if kept:
        model.calibrate([t for t, _ in kept], [label for _, label in kept])
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic",
                       rows: int = 6000) -> CompressionDistance:
    """Train on about ``rows`` of the labelled texts, chosen evenly; null and contradictory labels teach nothing."""
    clear = (labels.filter(F.col(label).isNotNull()).groupBy(id_col).agg(F.min(label).alias("__label"), F.max(label).alias("__most"))
             .filter("__label = __most").select(id_col, "__label"))
    chosen = F.broadcast(bounded_sample(clear, id_col, rows))  # bounded by rows
    got = docs.select(id_col, text_col).filter(F.col(text_col).isNotNull()).join(chosen, id_col).toLocalIterator()
    return train([(r[text_col], r["__label"]) for r in sorted(got, key=lambda r: str(r[id_col]))])


def score_toxicity(docs: DataFrame, model: CompressionDistance, *, text_col: str = "text", carry=("doc_id",)) -> DataFrame:
    """The probability that each whole text is toxic; null and empty texts get that of a text without gain."""
    return map_texts(docs, lambda: lambda texts: [model.scores(texts)], "score double", text_col=text_col, carry=carry, max_chars=1 << 22)
