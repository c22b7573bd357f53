import random
import re
from itertools import combinations

from lobbylens.llm import near_duplicates as near_duplicates_module
from lobbylens.llm.components import connected
from lobbylens.llm.near_duplicates import near_duplicates


def plain_groups(rows, length, percent=80):
    sets = {}
    for doc_id, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[k : k + length]) for k in range(max(1, len(own) - length + 1))} if own else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(k, len(sets[k]), find(k), find(k) == k) for k in sets}


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "KEY_ROWS", 9)
    monkeypatch.setattr(near_duplicates_module, "CLUSTER_ROWS", 7)
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)] + ["É", "Ab", "aB"]
    rows = [(5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "ONE"), (5005, "one two"), (5006, "one two three")]
    for family in range(40):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([5, 12, 60, 200]))]
        for copy in range(draw.choice([1, 1, 2, 6, 25])):
            text = list(base)
            for _ in range(draw.choice([0, 1, len(base) // 40, len(base) // 18])):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            base = text if family % 3 == 0 else base
            rows.append((draw.randrange(10**6) * 100 + family, " ".join(text)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for length in (2, 5):
        assert {tuple(r) for r in near_duplicates(frame, shingle_words=length).collect()} == plain_groups(rows, length)


def test_rows_without_an_id_stay_and_an_empty_table_stays_empty(spark):
    frame = spark.createDataFrame([(None, "a b c", 1), (None, "a b c", 1), (3, "a b c", 1), (3, "a b c", 1)], "doc_id long, text string, id int")
    out = sorted((tuple(r) for r in near_duplicates(frame, shingle_words=2).collect()), key=str)
    assert out == [(3, 2, 3, True), (3, 2, 3, True), (None, 2, None, True), (None, 2, None, True)]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    links = spark.createDataFrame([*chain, (7, 7), (9, 8), (8, 9), (1, 50), (2, 50), (50, 3)], "a long, b long")
    found = {r.node: r.component for r in connected(links).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {8: 8, 9: 8} | {k: 1 for k in (1, 2, 3, 50)}
