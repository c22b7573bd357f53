import hashlib
import random
import re

from lobbylens.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(rows, window=13):
    """Every window of every document, looked up among the windows of documents with smaller ids."""
    words = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    first = {}
    for doc_id, own in words:
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, own in words:
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < doc_id:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out.append((doc_id, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def digest(df):
    return sorted((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in df.collect())


def test_matches_a_plain_search_for_repeated_windows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(repeats, "RANGE_KEYS", 700)
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["é", " x", "Ω"]
    passages = [[draw.choice(vocabulary) for _ in range(draw.choice([12, 13, 14, 30, 80]))] for _ in range(12)]
    rows = [(900, None), (901, ""), (902, " \n\t "), (903, "a\x0bb\x1cc")]
    for doc_id in range(150):
        text = [draw.choice(vocabulary) for _ in range(draw.choice([0, 3, 40, 90]))]
        for _ in range(draw.choice([0, 1, 2])):
            k = draw.randint(0, len(text))
            text[k:k] = draw.choice(passages)[draw.choice([0, 0, 5]) :]
        rows.append((doc_id * 3, draw.choice([" ", "\n", "  "]).join(text)))
    rows += [(2000 + k, rows[60][1]) for k in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert digest(repeats.remove_repeats(frame)) == plain_removal(rows)


def test_other_columns_pass_through_and_an_empty_table_stays_empty(spark):
    frame = spark.createDataFrame([(1, "a b", "x", 7), (None, None, None, None)], "doc_id long, text string, chunk string, n_words int")
    out = repeats.remove_repeats(frame)
    assert out.columns == ["doc_id", "text", "chunk", "n_words", "n_removed"]
    assert {tuple(r) for r in out.collect()} == {(1, "a b", "x", 2, 0), (None, "", None, 0, 0)}
    assert repeats.remove_repeats(frame.limit(0)).count() == 0
