"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

import numpy as np

from lobbylens.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k - start + period >= max(6, 4 * period):
                found.setdefault((start, k + period), period)
            k += 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up_words(draw):
    """Words over a small alphabet with repeated phrases of many lengths, some of which hold repeats themselves."""
    out = []
    while len(out) < draw.choice([0, 5, 40, 300, 900]):
        phrase = [draw.choice("abc" if draw.random() < 0.5 else "abcdefghijkl") for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 31, 40, 64, 90]))]
        if draw.random() < 0.3:
            phrase[: len(phrase) // 2] = [phrase[0]] * (len(phrase) // 2)
        times = draw.choice([1, 2, 3, 4, 5, 9])
        out += (phrase * times)[: len(phrase) * times - draw.randrange(len(phrase))]
    return out


def test_runs_match_a_plain_search():
    draw = random.Random(3)
    texts = [made_up_words(draw) for _ in range(400)]
    codes = {x: np.uint64(draw.getrandbits(64)) for x in "abcdefghijkl"}
    hashes = np.array([codes[w] for words in texts for w in words], np.uint64)
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    starts, ends, periods = periodic_runs.runs(hashes, bounds)
    text = np.searchsorted(bounds, starts, "right") - 1
    found = [[] for _ in texts]
    for k, *run in zip(text, starts - bounds[text], ends - starts, periods):
        found[k].append(tuple(int(x) for x in run))
    for words, own in zip(texts, found):
        assert own == plain_runs(words), words


def test_texts_are_cut_to_one_copy(spark):
    draw = random.Random(5)
    texts = [" \n".join(made_up_words(draw)) for _ in range(60)] + [None, "", " \t ", "é " * 9, "b " * 5, "x y z " * 40_000]
    rows = [(k % 50, text, "own") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    out = [r for r in periodic_runs.collapse_runs(docs).collect()]
    for row, text in zip(out, texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 2000 else [(0, len(words), 2)]
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        assert [tuple(x) for x in row.runs] == runs and row.n_words == len(words)
        assert row.text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert row.strongest == (min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2])) if runs else None)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b"), (2, "plain text"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_summary(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (2, 0, 6, 1, 6000, digest("0,6,1\n6,9,2\n"), digest("a b c"))
    assert found[2] == (0, None, None, None, None, digest(""), digest("plain text"))
    assert found[3] == (0, None, None, None, None, digest(""), digest(""))
