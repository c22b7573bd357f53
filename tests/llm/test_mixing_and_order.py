import os
from collections import Counter

import numpy as np
import pyarrow as pa

from lobbylens.llm import mixing, pieces, training_order
from lobbylens.llm.permutation import permuted


def test_permutation_is_a_keyed_bijection():
    for size in (1, 2, 3, 5, 64, 65, 1000):
        assert sorted(permuted(np.arange(size), size, 9)) == list(range(size))
    assert list(permuted(np.arange(1000), 1000, 1)) != list(permuted(np.arange(1000), 1000, 2))


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 100, 500], [5, 2, 1]) == [30.0, 300.0, 280.0]
    assert mixing.targets([0, 8], [5, 2]) == [0.0, 8.0] and mixing.targets([], []) == []


def test_shards_are_equal_for_sources_of_any_size():
    for blocks in ([7, 0, 30, 1], [5000, 300, 20], [3_000_000_001, 1_234_567_891, 17]):
        quotas = mixing.split_quotas(np.array(blocks), 12, np.random.default_rng(3))
        assert quotas.sum(axis=0).tolist() == blocks and quotas.min() >= 0 and np.ptp(quotas.sum(axis=1)) <= 1
    rng = np.random.default_rng(4)
    found = np.bincount([mixing.drawn(4, 6, 5, rng) for _ in range(20_000)], minlength=5) / 20_000
    assert np.abs(found - np.array([6, 60, 120, 60, 6]) / 252).max() < 0.015


def test_mix_meets_its_targets_and_shards_share_no_words(spark):
    rows = [(k, "w " * (k % 97 * 9), [None, "a", "b", "é", "c"][0 if k % 50 == 0 else 1 + (k % 7 > 4) + (k % 11 > 7)]) for k in range(900)]
    docs = spark.createDataFrame([*rows, (9000, None, "a"), (9001, "", "only")], "doc_id long, text string, source string")
    runs = mixing.mix(docs, shards=8).collect()
    words, sizes, shards = Counter(), {}, Counter()
    for r in runs:
        if r.n_words:
            words.update((r.doc_id, r.epoch, k) for k in range(r.first_word, r.first_word + r.n_words))
            shards[r.shard] += r.n_words
        sizes[r.doc_id] = (r.size, r.target, r.source_no)
    assert set(words.values()) == {1} and len(sizes) == 902 and len(shards) == 8
    taken = Counter()
    for doc_id, _, _ in words:
        taken[doc_id] += 1
    assert all(taken[k] <= 3 * size for k, (size, _, _) in sizes.items())
    for source in {x[2] for x in sizes.values()}:
        own = [k for k, x in sizes.items() if x[2] == source]
        assert abs(sum(taken[k] for k in own) - sizes[own[0]][1]) <= 1
    assert sorted(map(str, mixing.mix(docs, shards=8).collect())) == sorted(map(str, runs))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_encoding_is_that_of_the_public_library_and_decodes_exactly(spark, sf001):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    odd = ["", " ", "  a  b\n\n c ", "日本語 🎉", "a" * 3000, "<s> </s>", "th" * 900, "a\n", "\n\n  \n"]
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate([*odd, "x▁y", "▁", " ▁ ▁▁ z", None])], "doc_id long, text string, ids int")
    given = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("n_chars < 3000").selectExpr("doc_id + 100 AS doc_id", "text", "1 AS ids")
    docs = docs.unionAll(given)
    encoded = pieces.encode_texts(docs)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in encoded.collect():
        text = texts[row.doc_id]
        assert row.ids is None if text is None else "▁" in text or row.ids == library.encode(text)
    assert {r.doc_id: r.text for r in pieces.decode_ids(encoded).collect()} == texts


def test_unigram_paths_have_the_largest_sum():
    scores = {"a": -1.0, "b": -1.5, "ab": -1.2, "ba": -2.2, "aba": -3.9, "bb": -2.0}
    vocabulary = pieces.Vocabulary({x: k for k, x in enumerate(scores)}, dict(enumerate(scores.values())), list(range(100, 356)), "unigram")

    def best(text):
        return max((best(text[len(x) :]) + s for x, s in scores.items() if text.startswith(x)), default=0.0 if not text else -1e9)

    for text in ("a", "abab", "abba", "bbabaab", "aababbabab"):
        path = list(pieces.best_pieces(text, vocabulary))
        assert "".join(vocabulary.names[k] for k in path) == text and abs(sum(vocabulary.scores[k] for k in path) - best(text)) < 1e-9
    assert "".join(vocabulary.names[k] for k in pieces.best_pieces("abba" * 200, vocabulary)) == "abba" * 200


def test_shards_hold_every_sequence_at_its_slot(spark, tmp_path):
    docs = spark.createDataFrame([(k, "some words " * (k % 40)) for k in range(120)] + [(None, None)], "doc_id long, text string").repartition(5)
    ordered = training_order.in_training_order(training_order.token_sequences(docs, length=16), shard_rows=50)
    rows = sorted(ordered.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows)))
    written = training_order.write_shards(ordered, tmp_path.as_uri()).collect()
    assert sum(r.records for r in written) == len(rows)
    for row in rows:
        with open(tmp_path / f"{row.shard:08d}.bin", "rb") as file:
            file.seek(row.offset)
            assert file.read(32) == bytes(row.record)
    encoder = pieces.Encoder(pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))
    parts = {}
    for row in rows:
        ids, begin = np.frombuffer(row.record, "<u2").tolist(), 0
        for doc_id, first, size in zip(row.doc_ids, row.first_tokens, row.n_tokens, strict=True):
            parts.setdefault(doc_id, {})[first] = ids[begin : begin + size]
            begin += size
        assert set(ids[begin:]) <= {training_order.END_ID}
    whole = {doc_id: [i for first in sorted(own) for i in own[first]] for doc_id, own in parts.items()}
    assert all(first == 0 or first - 1 in {f + len(x) - 1 for f, x in own.items()} for own in parts.values() for first in own)
    assert {ids[-1] for ids in whole.values()} == {training_order.END_ID}
    texts = encoder.decode(pa.array([ids[:-1] for ids in whole.values()], pa.list_(pa.int32()))).to_pylist()
    assert dict(zip(whole, texts)) == {None: "", **{k: "some words " * (k % 40) for k in range(120)}}
    # Only the last record of a task may hold fewer tokens than it has room for.
    assert sum(sum(r.n_tokens) < 16 for r in rows) <= 5


def test_an_empty_table_has_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert training_order.in_training_order(training_order.token_sequences(docs)).count() == 0


def test_the_job_stores_its_shards(spark, sf001, monkeypatch):
    whole = training_order.in_training_order
    monkeypatch.setattr(training_order, "in_training_order", lambda sequences: whole(sequences, shard_rows=300))
    rows = training_order.training_sequences_job(spark, sf001).collect()
    assert [r.slot for r in rows] == list(range(len(rows))) and len({r.file for r in rows}) == -(-len(rows) // 300) > 1
    stored = {name: open(name.removeprefix("file:"), "rb").read() for name in {r.file for r in rows}}
    assert sum(map(len, stored.values())) == 1024 * len(rows)
    assert all(stored[r.file][r.offset : r.offset + 1024] == r.record for r in rows)


def test_mix_keeps_repeated_rows_and_documents_without_an_id(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, "one two", "a"), (2, "one two", "a"), (None, "", None), (None, "three", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.taken_words(docs).collect()
    assert sorted(((r["doc_id"] or 0, r["size"]) for r in taken)) == [(0, 0), (0, 1), (1, 0), (1, 0), (2, 2), (2, 2)]
    assert all(r["taken"] <= 3 * r["size"] for r in taken)
    assert mixing.mixed_documents(docs).where("doc_id IS NULL").count() == 2


def test_every_source_with_a_target_keeps_a_document(spark):
    rows = [(0, "long", "word " * 5000)] + [(k, "even" if k % 2 else "short", "word " * 10) for k in range(1, 1001)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mixed_documents(docs).collect()
    assert {r.source for r in found} == {"long", "even", "short"} and {tuple(r) for r in found} <= set(rows)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_the_mix_keeps_copies_of_a_document_apart(spark):
    rows = [(k, "small" if k < 200 else "large", "word " * 50) for k in range(4000)]
    found = [r.doc_id for r in mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()]
    assert len(found) > len(set(found)) and sum(a == b for a, b in zip(found, found[1:])) < 5
