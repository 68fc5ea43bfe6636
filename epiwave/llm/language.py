"""Language of a text: multinomial logistic regression on TF-IDF weighted character n-grams.

Runs of two and three characters are hashed into a fixed number of buckets. The
regression is trained with follow-the-regularised-leader, whose elastic-net penalty leaves
most weights at zero, and its scores are calibrated by a temperature on texts kept apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwave.llm.batches import bounded_sample, fold_of, map_texts, reach_workers, runs_of

BUCKETS = 1 << 16
SCALE = 50.0  # an average text has weights that sum to this
BLOCK = 1 << 19  # bytes of text whose n-grams are held at a time


def buckets_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all texts in one row, and where each text begins (with the end at last).

    A text of one character has one n-gram, with the space that stands around every text.
    """
    coded = [f" {(t or '').lower()} ".encode("utf-32-le", "surrogatepass") for t in texts]
    ends = np.cumsum([len(c) // 4 for c in coded])
    chars = np.frombuffer(b"".join(coded) + bytes(8), "<u4")
    pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + chars[2:] * np.uint32(0x27D4EB2F)
    out = np.stack([pairs[:-1] >> 16, triples >> 16], 1)
    out[ends - 1] = BUCKETS  # runs that reach into the next text count for nothing
    out[np.maximum(ends - 2, 0), 1] = BUCKETS
    return out.ravel(), np.concatenate([[0], ends * 2])


def inverse_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """ln((1 + n) / (1 + texts with the bucket)) + 1 over all rows of docs; only sums per bucket reach the driver."""
    reach_workers(docs.sparkSession)

    def count(frames):
        seen = np.zeros(BUCKETS + 2, np.int64)  # the last counts texts
        for frame in frames:
            texts = frame.column(0)
            for begin, end in runs_of(texts, BLOCK):
                buckets, at = buckets_of(texts.slice(begin, end - begin).to_pylist())
                for a, b in zip(at, at[1:], strict=False):
                    present = np.zeros(BUCKETS + 2, bool)
                    present[buckets[a:b]] = present[-1] = True
                    seen += present
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": used, "texts": seen[used]})

    rows = docs.select(text_col).mapInArrow(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    seen = np.zeros(BUCKETS + 2)
    for bucket, texts in rows.collect():
        seen[bucket] = texts
    weights = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    weights[BUCKETS] = 0
    return weights


class LanguageModel:
    """Weights for each bucket and language, already multiplied by the inverse frequencies."""

    def __init__(self, languages: list[str], frequencies: np.ndarray, weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0):
        self.languages, self.frequencies = languages, frequencies.astype(np.float32)
        self.weights, self.bias, self.temperature = (weights * frequencies[:, None]).T.astype(np.float32).copy(), bias, temperature

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Logits before the temperature, a row for each text."""
        buckets, at = buckets_of(texts)
        total = np.maximum(np.add.reduceat(self.frequencies[buckets], at[:-1], dtype=np.float64), 1e-9)
        sums = [np.add.reduceat(w[buckets], at[:-1], dtype=np.float64) for w in self.weights]
        return np.stack(sums, 1) / total[:, None] * SCALE + self.bias

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        import regex

        letter = regex.compile(r"\p{L}").search
        if not texts:
            return [], []
        chances = softmax(self.scores(texts) / self.temperature)
        best = chances.argmax(1)
        known = [t is not None and letter(t) is not None for t in texts]
        return ([self.languages[b] if k else "und" for b, k in zip(best, known, strict=True)],
                [float(chances[i, b]) if k else 0.0 for i, (b, k) in enumerate(zip(best, known, strict=True))])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(samples: list[tuple[np.ndarray, np.ndarray, str]], frequencies: np.ndarray, *, rate: float = 0.5, l1: float = 1e-3,
          l2: float = 1e-3, epochs: int = 3) -> LanguageModel:
    """Fit on (buckets, counts, language) samples; every fifth is kept to choose the temperature."""
    languages = sorted({lang for *_, lang in samples})
    target = {lang: i for i, lang in enumerate(languages)}
    z, n = (np.zeros((BUCKETS + 1, len(languages))) for _ in range(2))

    def weights_of(rows):
        steps = (0.1 + np.sqrt(n[rows])) / rate + l2
        return np.where(np.abs(z[rows]) > l1, -(z[rows] - np.sign(z[rows]) * l1) / steps, 0.0)

    def features(buckets, counts):
        x = counts * frequencies[buckets]
        return x / max(x.sum(), 1e-9) * SCALE

    # The last row is the bias: a feature that is always one.
    rng = np.random.default_rng(1)
    fitted = [s for i, s in enumerate(samples) if i % 5] or samples
    for _ in range(epochs):
        for i in rng.permutation(len(fitted)):
            buckets, counts, lang = fitted[i]
            rows, x = np.append(buckets, BUCKETS), np.append(features(buckets, counts), 1.0)
            w = weights_of(rows)
            error = softmax((x @ w)[None])[0]
            error[target[lang]] -= 1
            g = x[:, None] * error
            z[rows] += g - (np.sqrt(n[rows] + g * g) - np.sqrt(n[rows])) / rate * w
            n[rows] += g * g
    w = weights_of(np.arange(BUCKETS + 1))
    bias, w[BUCKETS] = w[BUCKETS].copy(), 0
    kept = samples[::5]
    logits = np.array([features(b, c) @ w[b] + bias for b, c, _ in kept])
    right = np.array([target[lang] for *_, lang in kept])
    losses = {t: -np.log(softmax(logits / t)[np.arange(len(kept)), right] + 1e-12).mean() for t in np.geomspace(0.2, 5, 41)}
    return LanguageModel(languages, frequencies, w, bias, float(min(losses, key=losses.get)))


def fit_language_model(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = 3000) -> LanguageModel:
    """Train on the labelled rows of ``docs``: n-gram frequencies over all, weights on about ``rows`` of them.

    Rows without a language or a text teach nothing. A sampled text is sent to the driver as the counts
    of its n-gram buckets, whose size is bounded however long the text.
    """
    labelled = docs.filter(F.col(lang_col).isNotNull())
    frequencies = inverse_frequencies(labelled, text_col)

    def counted(texts):
        out = []
        for t in texts:
            buckets, counts = np.unique(buckets_of([t])[0], return_counts=True)
            inside = buckets < BUCKETS
            out.append((buckets[inside].tolist(), counts[inside].tolist()))
        return list(zip(*out, strict=True))

    sample = map_texts(bounded_sample(labelled, id_col, rows), lambda: counted, "buckets array<int>, counts array<int>", text_col=text_col, carry=[id_col, lang_col])
    got = sorted(sample.toLocalIterator(), key=lambda r: str(r[0]))
    samples = [(np.array(r.buckets, np.int64), np.array(r.counts, np.float64), r[1]) for r in got if r.buckets]
    if not samples:
        return LanguageModel(["und"], frequencies, np.zeros((BUCKETS + 1, 1)), np.zeros(1))
    return train(samples, frequencies)


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", carry=("doc_id",)) -> DataFrame:
    """lang_pred and score of every whole text; ``und`` and 0 for null texts and those without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda: shared.value.predict, "lang_pred string, score double", text_col=text_col, carry=carry, max_chars=BLOCK)


def split_for_training(docs: DataFrame, folds: int, held_out: int, id_col: str = "doc_id") -> DataFrame:
    """The rows to learn from: all but one fold."""
    return docs.filter(fold_of(id_col, folds) != held_out)
