import random

import numpy as np
import pytest

from epiwave.llm.queries import periodic_runs
from epiwave.llm.repeats import find_runs, runs_of_numbers


def plain_runs(words, least):
    """Every lag tried at every position; the smallest period of each stretch."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(least, 2 * period):
                found.setdefault((start, i - start + period), period)
            i = max(i, start + 1)
    return sorted(([s, n, p] for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(3)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 80))]
        if len(words) > 20 and rng.random() < 0.6:
            a = rng.randrange(len(words) // 2)
            period = rng.randint(1, (len(words) - a) // 2)
            words = [words[i] if i < a else words[a + (i - a) % period] for i in range(len(words))]
        least = rng.choice([12, 12, 7, 4, 1])
        assert runs_of_numbers(np.array(words, np.int64), least, most=rng.choice([5, 1 << 18])).tolist() == plain_runs(words, least)


def test_one_word_repeated_very_often_is_one_run():
    assert runs_of_numbers(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]


def test_odd_texts(spark):
    words = " ".join(map(str, range(8)))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t ", "x"), (4, "a b " * 6, "x"), (4, "a b " * 6, "x"), (5, f"z {words}\n{words} y", "x"), (6, "a " * 11, "x")]
    found = sorted(find_runs(spark.createDataFrame(rows, "id int, text string, runs string"), carry=("id", "runs")).collect(), key=lambda r: r.id)
    assert [(r.id, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 12, 2)], "a b"), (4, [(0, 12, 2)], "a b"), (5, [(1, 16, 8)], f"z {words} y"),
        (6, [], " ".join("a" * 11))]
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("text, expected", [("a b " * 6, (1, 0, 12, 2, 6000)), ("a b", (0, None, None, None, None)), (None, (0, None, None, None, None))])
def test_longest_run(spark, text, expected):
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == expected
