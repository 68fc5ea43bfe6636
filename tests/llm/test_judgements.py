"""Operators that learn or judge: bounds, held-out accuracy, and defined results for odd rows.

All texts, labels and pages are made up for the tests.
"""

import random
from math import comb

import pytest
from pyspark.sql import functions as F

from epiwave.llm import html_text, language, licenses, neural_lm, quality, toxicity
from epiwave.llm.batches import bounded_sample

WORDS = {"en": "the of and that with from house river green", "de": "der die und nicht mit über Straße Häuser schön", "fr": "le les des où été très garçon maison été"}


def text_of(lang, rng, n=60):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, text_of(lang, rng), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    return spark.createDataFrame([*rows, (900, None, "en"), (901, "", None), (902, "123 !?", "de"), (None, "the", "en"), (5, rows[5][1], rows[5][2])],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit("mine"))


def test_binomial_bound_is_exact():
    for k, n, p in ((0, 10, 0.3), (3, 40, 0.05), (12, 60, 0.2)):
        assert quality.chance_of_at_most(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_keep_their_promise():
    rng = random.Random(0)
    broken = 0
    for _ in range(200):
        good, bad = {}, {}
        for _ in range(2000):
            rate = int(rng.expovariate(1 / 50))
            good[rate] = good.get(rate, 0) + 1
        for _ in range(400):
            rate = int(rng.expovariate(1 / 400))
            bad[rate] = bad.get(rate, 0) + 1
        cutoff = quality.certified_cutoff(good, bad, risk=0.02, doubt=0.05)
        broken += cutoff is not None and 2.718281828 ** (-cutoff / 50) > 0.02
    assert broken <= 20
    assert quality.certified_cutoff({1: 10}, {9: 10}, 0.01, 0.05) is None  # too few to prove anything


def test_counts_of_a_text():
    assert quality.measure("A b c A b c\nx #1\nx #1\n\n") == (10, 12, 2, 1, 6, 2)
    assert quality.measure(None) == quality.measure("") == (0,) * 6


def test_quality_of_odd_rows(docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, None)], "doc_id long, quality int")
    rows = quality.judge_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(r.kept == (not r.base_failed) for r in rows)


def test_languages_of_held_out_texts(docs):
    model = language.fit_language_model(language.split_for_training(docs, 4, 2))
    found = language.identify_languages(docs, model, carry=["doc_id", "lang", "score"]).collect()
    assert len(found) == docs.count()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id is not None and r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id in (900, 901, 902)} == {"und"}


def test_every_character_reaches_the_compressor():
    codes = toxicity.WordCodes()
    base = toxicity.encoded("short words, " + "長" * 99 + "終", codes)
    assert len(base) == (2 + 50) * toxicity.CODE
    for changed in ("short wordz, " + "長" * 99 + "終", "short words, " + "長" * 99 + "始"):
        assert toxicity.encoded(changed, codes) != base


def test_toxic_texts_are_told_apart():
    rng = random.Random(3)
    plain = lambda: [f"w{rng.randint(0, 300)}" for _ in range(60)]
    texts = [(" ".join(plain() + rng.choices(["idiot", "scum", "moron"], k=3) * (i % 2)), i % 2) for i in range(400)]
    model = toxicity.train(texts[:300])
    right = [(s >= 0.5) == bool(label) for s, (_, label) in zip(model.scores([t for t, _ in texts[300:]]), texts[300:], strict=True)]
    assert sum(right) >= 90
    assert all(0 <= s < 0.5 for s in model.scores([None, "", "w1"]))


def test_likelihoods_match_direct_counts(docs, spark):
    from collections import Counter
    from math import log10
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").collect()
    learn = {r.doc_id for r in docs.where(F.col("doc_id") % 3 != 0).select("doc_id").collect()}
    unique = spark.createDataFrame(rows, "doc_id long, text string")
    words = {r.doc_id: neural_lm.words_of(r.text) for r in rows}
    counts = Counter(w for i, ws in words.items() if i in learn for w in ws)
    total = sum(counts.values())
    scored = neural_lm.score_texts(unique, F.col("doc_id") % 3 != 0, block_bytes=20_000).collect()
    assert len(scored) == len(rows)
    for r in scored:
        want = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(want) and r.n_tokens == len(words[r.doc_id]) and r.train_tokens == total
        assert r.n_known == sum(counts[w] > 0 for w in words[r.doc_id]) and r.score < 0
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)


def test_every_training_text_shapes_the_weights(spark):
    rng = random.Random(4)
    texts = {i: text_of("en", rng) for i in range(60)}
    frame = lambda rows: spark.createDataFrame(list(rows.items()), "doc_id long, text string").coalesce(2)
    docs = frame(texts)
    sampled = {r.doc_id for r in bounded_sample(docs, "doc_id", 10).collect()}
    other = next(i for i in texts if i not in sampled)
    counts = neural_lm.count_words(docs.select(F.lit(0).alias("block"), "text", F.lit(True).alias("learn"))).checkpoint()
    turned = frame(texts | {other: " ".join(reversed(texts[other].split()))})
    first, again, changed = (neural_lm.fit_language_model(d, counts, rows=10).p["recur"] for d in (docs, docs, turned))
    assert (first == again).all() and (first != changed).any()


def test_model_is_a_distribution_and_carries_its_state():
    import numpy as np
    model = neural_lm.GatedModel([b"a", b"b", neural_lm.END], hidden=4, classes=2)
    model.fit([np.array([1, 2, 3])] * 40, updates=20)
    state = np.zeros((4, 4), np.float32)
    assert np.exp(model.log_chances(state, np.arange(4))).sum() == pytest.approx(1, abs=1e-4)
    row = np.array([1, 2] * 50 + [3], np.int32)
    assert model.score([row], window=7)[0] == pytest.approx(model.score([row, row[:5]], window=64)[0], rel=1e-4)


def plain_log_likelihood(p, row, end, cuts):
    """One word after the other, in double precision, straight from the model's definition."""
    import numpy as np
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    n, h, last, out = len(p["recur"]), np.zeros(len(p["recur"])), end, 0.0
    for word in row:
        h = np.zeros(n) if last == end else h
        x, r = p["embed"][last] + p["bias"], h @ p["recur"]
        update, reset = sigmoid(x[:n] + r[:n]), sigmoid(x[n:2 * n] + r[n:2 * n])
        h = h + update * (np.tanh(x[2 * n:] + reset * r[2 * n:]) - h)
        kind = next(c for c in range(len(cuts)) if cuts[c] <= word < cuts[c + 1])
        own = slice(cuts[kind], cuts[kind + 1])
        for logits, chosen in ((h @ p["class"] + p["class_bias"], kind), (h @ p["word"][:, own] + p["word_bias"][own], word - cuts[kind])):
            out += logits[chosen] - np.log(np.exp(logits).sum())
        last = word
    return out


def test_scores_and_gradients_equal_a_plain_restatement():
    import numpy as np
    rng = np.random.default_rng(3)
    model = neural_lm.GatedModel([b"%d" % i for i in range(9)] + [neural_lm.END], hidden=5, classes=3)
    model.p = {k: (v + 0.5 * rng.standard_normal(v.shape) * (v > -1e3)).astype(np.float32) for k, v in model.p.items()}
    end, p = model.ids[neural_lm.END], {k: v.astype(float) for k, v in model.p.items()}
    rows = [np.array([*rng.integers(0, 10, n), end], np.int32) for n in (0, 1, 7, 40, 3)]
    assert np.allclose(model.score(rows, window=4, together=2), [plain_log_likelihood(p, r, end, model.cuts) for r in rows], rtol=1e-4)

    target = np.array([[1, 2, end, 3, 4], [5, 5, 0, 7, 8]], np.int32)
    previous = np.c_[[end, end], target[:, :-1]]
    grads, _ = model.gradients(np.zeros((2, 5), np.float32), previous, target)
    loss = lambda: -sum(plain_log_likelihood(p, r, end, model.cuts) for r in target)
    for name in p:
        for at in rng.integers(0, p[name].size, 12):
            if p[name].flat[at] > -1e3:
                p[name].flat[at] += 1e-5
                more = loss()
                p[name].flat[at] -= 2e-5
                slope = (more - loss()) / 2e-5
                p[name].flat[at] += 1e-5
                assert grads[name].flat[at] == pytest.approx(slope, abs=2e-3), name


PAGE = """<html><head><title>t</title></head><body><div id="header"><a href=/>Home</a></div><div class="cookie-banner">We use cookies, accept them all.</div>
<div class="content"><h1>Title</h1><p>First &amp; long   paragraph, with<br>commas, read as text of the article by all.</p><p>Second paragraph, also
long enough to be read, and it ends here.</p><div class="ad">Buy now!</div></div><div id="comments"><p>I think this is nice, thanks.</p></div></body></html>"""


def test_main_text_without_marks():
    rng = random.Random(2)
    line = lambda n: " ".join(rng.choice(["one", "two,", "three", "four."]) for _ in range(n))
    pages = [f"<body><nav><ul><li><a href=/>{line(1)}</a></li></ul></nav><div class='ad'>{line(6)}</div><article><h1>{line(3)}</h1>"
             + "".join(f"<p>{line(rng.randint(1, 60))}</p>" for _ in range(rng.randint(1, 6))) + f"</article><footer>{line(9)}</footer></body>" for _ in range(100)]
    model = html_text.train(pages)
    assert html_text.main_texts([PAGE, None, "", "<p"], model)[0].split("\n\n") == [
        "Title", "First & long paragraph, with commas, read as text of the article by all.", "Second paragraph, also long enough to be read, and it ends here."]
    assert html_text.main_texts([None, ""], model) == ["", ""]


def test_kept_elements_have_kept_ancestors():
    import numpy as np
    page, rng = html_text.Page(PAGE), np.random.default_rng(0)
    for _ in range(50):
        kept = page.decide(rng.normal(size=len(page.tags)))
        assert all(kept[page.parents[i]] for i in np.flatnonzero(kept) if i)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0"),
        ("a/b/c/d/y.py", None), ("a/b/c/d/z.py", "text\n# Licensed under CC BY-NC 4.0.\nmore"), ("other/w.py", "a licence to print money"), (None, "")],
        "path string, text string").withColumn("license", F.lit("mine"))
    rows = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(files).collect()}
    assert rows == {"a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/c/COPYING": ("Apache-2.0", None), "a/b/c/d/y.py": ("Apache-2.0", "a/b/c"),
                    "a/b/c/d/z.py": ("CC-BY-NC-4.0", None), "other/w.py": (None, None), None: (None, None)}


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    assert language.identify_languages(none, language.fit_language_model(none)).count() == 0
    assert neural_lm.score_texts(none, F.lit(True)).count() == 0
    assert quality.judge_quality(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
