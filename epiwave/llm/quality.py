"""Quality rules whose cutoffs come with a guarantee on how many good texts they reject.

Each rule compares one rate of a text with a cutoff. For each stratum the cutoff is
chosen on labelled texts so that, with the stated confidence, no more than the
stated share of good texts is rejected by all the rules together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce
from math import exp, lgamma, log, log1p

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwave.llm.batches import ASCII_SPACE, map_texts
from epiwave.session import work_dir

SYMBOLS = "#*$%&|<>"
UPPER = bytes(range(65, 91))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long"

#: Name of each rule and the rate it judges, in thousandths of the words (or characters) of the text.
RATES = {
    "symbols": lambda: 1000 * F.col("n_symbols") / F.col("n_words"),
    "repeats": lambda: 1000 * F.col("n_repeat_words") / F.col("n_words"),
    "repeated_lines": lambda: 1000 * F.col("n_dup_lines") / F.col("n_words"),
    "capitals": lambda: 1000 * F.col("n_upper") / F.col("word_chars"),
}


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated 3-word windows, A-Z."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()
    chars = len(text) - sum(map(text.count, ASCII_SPACE))
    lines = [x for x in text.split("\n") if x.strip(ASCII_SPACE)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, w in enumerate(windows):
            if counts[w] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(raw) - len(raw.translate(None, UPPER)))


def measure_texts(docs: DataFrame, *, text_col: str = "text", carry=("doc_id",)) -> DataFrame:
    """The counts that the rules use, for every whole text; null and empty texts count zero everywhere."""
    return map_texts(docs, lambda: lambda texts: list(zip(*map(measure, texts), strict=True)), MEASURES,
                     text_col=text_col, carry=carry)


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial in n and p, exactly."""
    logs = [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, exp(top) * sum(exp(x - top) for x in logs))


def certified_cutoff(good: dict[int, int], bad: dict[int, int], risk: float, doubt: float) -> int | None:
    """The cutoff in thousandths above which to reject, or None if none is proven safe.

    ``good`` and ``bad`` count labelled texts by rate. Cutoffs are tested from the highest rate
    down, each at level ``doubt``, and testing stops at the first that fails; in this fixed order
    the chance that any accepted cutoff rejects over ``risk`` of good texts stays
    below ``doubt``. Among those accepted, the one that rejects most bad texts
    wins, each good text rejected counting as ten bad ones; of ties the highest.
    """
    n = sum(good.values())
    best, most = None, 0
    wrong = right = 0
    for rate in sorted(good.keys() | bad.keys(), reverse=True):
        wrong += good.get(rate, 0)
        right += bad.get(rate, 0)
        if wrong > risk * n or chance_of_at_most(wrong, n, risk) > doubt:
            break
        if right - 10 * wrong > most:
            best, most = rate - 1, right - 10 * wrong
    return best


def choose_cutoffs(labelled: DataFrame, *, stratum: str, label: str, risk: float = 0.02, doubt: float = 0.05) -> dict:
    """{(stratum, rule): cutoff} from all labelled texts.

    The rates are counted by thousandth on the executors, so what reaches the driver
    is bounded by strata and rules, not by texts. ``risk`` is shared out over the
    rules, and ``doubt`` over rules and strata (Bonferroni).
    """
    rows = (labelled.filter(F.col(label).isNotNull() & (F.col("n_words") > 0))
            .select(F.col(stratum).alias("stratum"), F.col(label).alias("label"),
                    F.explode(F.create_map(*[x for name, rate in RATES.items() for x in (F.lit(name), F.least(F.ceil(rate()), F.lit(8000)))])).alias("rule", "rate"))
            .groupBy("stratum", "rule", "label", "rate").count().collect())
    counts: dict = defaultdict(lambda: ({}, {}))
    for r in rows:
        counts[r.stratum, r.rule][0 if r.label == 1 else 1][r.rate] = r["count"]
    found = {key: certified_cutoff(good, bad, risk / len(RATES), doubt / len(counts)) for key, (good, bad) in counts.items()}
    return {key: cutoff for key, cutoff in found.items() if cutoff is not None}


def judge_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", stratum: str = "lang",
                  label: str = "quality", risk: float = 0.02, doubt: float = 0.05) -> DataFrame:
    """Counts and verdict of every text: id, the counts, base_failed, rejected_by and kept.

    A text fails outright with fewer than 50 words, or if over half of its words lie in repeated
    3-word windows. Otherwise it is kept unless a rate exceeds the certified cutoff of
    its stratum. A stratum with too few labelled texts to prove a cutoff rejects nothing by rate,
    and so does one that has no labels. Null strata form one stratum. Labels that
    disagree about an id, and null ones, are left out. Repeated rows are judged alike.
    """
    work_dir(docs.sparkSession)
    measured = measure_texts(docs, text_col=text_col, carry=[id_col, stratum]).checkpoint()
    clear = (labels.filter(F.col(label).isNotNull()).groupBy(F.col(id_col)).agg(F.min(label).alias("__label"), F.max(label).alias("__most"))
             .filter("__label = __most").drop("__most"))
    known = measured.filter("n_words >= 50 and 2 * n_repeat_words <= n_words").join(clear, id_col)
    cutoffs = choose_cutoffs(known, stratum=stratum, label="__label", risk=risk, doubt=doubt)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = [F.when(F.col(stratum).eqNullSafe(F.lit(s)) & (F.ceil(RATES[rule]()) > cutoff), F.lit(rule)) for (s, rule), cutoff in sorted(cutoffs.items(), key=str)]
    broken = reduce(lambda a, b: F.coalesce(a, b), over, F.lit(None).cast("string"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("rejected_by", F.when(~F.col("base_failed"), broken))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
            .drop(stratum))
