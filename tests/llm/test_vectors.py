import numpy as np
from pyspark.sql import functions as F

from lobbylens.llm import neighbours, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors():
    """Families of near copies among random directions, with vectors that have none."""
    draw = np.random.default_rng(2)
    rows = []
    for family in range(60):
        base = draw.standard_normal(24)
        for _ in range(draw.choice([1, 1, 3, 40])):
            rows.append((base + draw.standard_normal(24) * draw.choice([0.0, 0.02, 0.1, 0.15]), int(family % 3)))
    rows = [(k * 5, [float(x) for x in np.float32(v)], label) for k, (v, label) in enumerate(rows)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, []]
    return rows + [(100_001 + k, v, 1) for k, v in enumerate(odd)] + [(100_050, rows[0][1], None), (100_051, rows[0][1], rows[0][2])]


def usable(rows):
    return [(k, np.array(v, float), label) for k, v, label in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]


def cosine(a, b):
    return (a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))


def test_nearest_vectors_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 150)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 30)
    rows = made_up_vectors()
    out = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in out.collect()}
    own, hits, total = usable(rows), 0, 0
    for query, vector, _ in own:
        if query % 50 == 0:
            best = sorted((-cosine(vector, v), k) for k, v, _ in own if k != query)[:5]
            total += 5
            hits += len({k for _, k in best} & {found[query, rank][0] for rank in range(1, 6)})
            assert all(abs(found[query, rank][1] - cosine(vector, dict((k, v) for k, v, _ in own)[found[query, rank][0]])) < 1e-9 for rank in range(1, 6))
    assert total == len(found) and hits >= 0.95 * total


def test_few_candidates_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (2, [1.0, 0.0], 1), (50, [1.0], 1)], SCHEMA)
    out = neighbours.nearest(frame, F.col("vec_id") % 50 == 0)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in out.collect()) == [(0, 1, 2), (0, 2, 3)]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_vector_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SHARD_ROWS", 90)
    rows = made_up_vectors()
    own = usable(rows)
    links = {k: set() for k, _, _ in rows}
    for k, a, label in own:
        links[k] |= {j for j, b, other in own if j != k and label is not None and label == other and cosine(a, b) >= 0.98}
    component = {}
    for k in sorted(links):
        todo = [k] if k not in component else []
        while todo:
            if (j := todo.pop()) not in component:
                component[j] = k
                todo += links[j]
    out = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in out.collect()} == {(k, len(links[k]), component[k], component[k] == k) for k in links}
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tight_groups_among_many_others_are_found_whole(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((60, 200))
    rows = np.tile(centres, (30, 1)) + 0.003 * draw.standard_normal((1800, 200))
    rows = np.concatenate([rows, centres[:1].repeat(300, 0) + 0.01 * draw.standard_normal((300, 200))])
    group = np.concatenate([np.tile(np.arange(60), 30), np.zeros(300, int)])
    frame = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_duplicate_vectors(frame).collect()}
    assert found == {k: (329 if own == 0 else 29, own) for k, own in enumerate(group.tolist())}
