"""Allow or block web addresses by rules and, where none fits, by two character language models.

Both models are variable-order Markov models over host and path, one of accepted and one of rejected addresses. The
probability of a character after the :data:`LONGEST` characters before it is smoothed with that after one character less,
down to single characters. An address scores the difference of its log-likelihoods by character; the threshold is the
one that best separates addresses that the models did not learn from.

The models learn from four fifths of the addresses that the rules decide; the threshold comes from all the others, whose
scores are counted to :data:`DECIMALS` decimals.

* The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; the path reaches
  to ``?``, ``#`` or the end. Both are empty for a null or other text; its score is 0.
* If the rules accept nothing or reject nothing, all scores are 0 and every other address is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm.textbytes import segments, text_buffer

#: Rules of the page filter: host and path, and whether addresses below them are allowed.
PAGE_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
)
LONGEST = 4
BUCKETS = 1 << 18
DECIMALS = 4
#: Occurrences that a shorter context's estimate counts for.
SMOOTHING = 2.0


def _codes(urls: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list[np.ndarray]]]:
    """For a range of addresses: where each begins, and by order the hash of the 0 to ``LONGEST`` + 1 bytes up to a position."""
    data, offsets = text_buffer(urls)
    for first, last in segments(offsets):
        part = data[offsets[first] : offsets[last]].astype(np.uint32)
        begins = offsets[first:last] - offsets[first]
        into = np.arange(len(part)) - np.repeat(begins, np.diff(np.append(begins, len(part))))
        orders, code = [np.zeros(len(part), np.uint32)], np.zeros(len(part), np.uint32)
        for back in range(LONGEST + 1):
            own = np.zeros(len(part), np.uint32)
            own[back:] = part[: len(part) - back] + 1
            own[into < back] = 0
            code = (code + own) * np.uint32(0x01000193) + np.uint32(back)
            orders.append((code * np.uint32(0x9E3779B1)) >> np.uint32(14))
        yield first, last, begins, orders


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each sequence occurs in accepted and in rejected addresses, by its place in the array of both models."""
    counts = np.zeros((2, LONGEST + 2, BUCKETS), np.int64)
    for batch in batches:
        accepted = pc.equal(batch["verdict"], "allow")
        for model, chosen in zip(counts, (accepted, pc.invert(accepted))):
            for _, _, _, orders in _codes(batch["address"].filter(chosen)):
                for own, code in zip(model, orders):
                    own += np.bincount(code, minlength=BUCKETS)
    places = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(counts.ravel()[places])], ["place", "n"])


def learn(known: DataFrame) -> np.ndarray:
    """The counts of both models from every ``address`` and ``verdict``; empty if one of them has nothing to learn from."""
    found = known.select("address", "verdict").mapInArrow(_count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    models = np.zeros(2 * (LONGEST + 2) * BUCKETS)
    models[found["place"].to_numpy()] = found["n"].to_numpy()
    models = models.reshape(2, LONGEST + 2, BUCKETS)
    return models if models.any(axis=(1, 2)).all() else np.zeros(0)


def _log_likelihoods(counts: np.ndarray, begins: np.ndarray, orders: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """The log-likelihood of each address under one model.

    A context is the sequence up to the position before, so its count is that of the sequence of the same length there.
    """
    chance = np.full(len(orders[0]), 1 / 256)
    starts = np.zeros(len(chance), bool)
    starts[begins[sizes > 0]] = True
    for order in range(LONGEST + 1):
        seen = counts[order + 1][orders[order + 1]]
        context = np.roll(counts[order][orders[order]], 1)
        if order:
            context[starts] = 0
        context = np.maximum(context, seen)
        chance = (seen + SMOOTHING * chance) / (context + SMOOTHING)
    sums = np.concatenate([[0], np.cumsum(np.log(chance))])
    return sums[begins + sizes] - sums[begins]


def _scores(urls: pa.Array, models: np.ndarray) -> np.ndarray:
    out = np.zeros(len(urls))
    for first, last, begins, orders in _codes(urls):
        sizes = np.diff(np.append(begins, len(orders[0])))
        if len(models) == 2 and len(orders[0]):
            accepted, rejected = (_log_likelihoods(x, begins, orders, sizes) for x in models)
            out[first:last] = (accepted - rejected) / np.maximum(sizes, 1)
    return out


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path ``path`` starts with."""
    fits = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda x: len(x[0])):
        own, slash, below = rule.partition("/")
        fits = F.when(F.concat(F.lit("."), host).endswith("." + own) & path.startswith(slash + below), F.lit(rule)).otherwise(fits)
    return fits


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits, the models' ``score`` and the ``verdict``."""
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "score", "verdict", "address")
    judged = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    verdict = F.lit(None).cast("string")
    for rule, own in rules:
        verdict = F.when(F.col("rule") == rule, own).otherwise(verdict)

    known = judged.select("address", verdict.alias("verdict")).where("verdict IS NOT NULL")
    known = known.withColumn("held_out", F.crc32("address") % 5 == 0)
    models = spark.sparkContext.broadcast(learn(known.where("NOT held_out")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_scores(batch["address"], models.value))], [*batch.schema.names, "score"])

    tried = known.where("held_out").groupBy("address", "verdict").agg(F.count("*").alias("rows"))
    tried = tried.mapInArrow(score, "address string, verdict string, rows long, score double")
    tried = tried.groupBy(F.round("score", DECIMALS).alias("score"), "verdict").agg(F.sum("rows").alias("rows"))
    threshold = best_threshold([(r.score, r.verdict == "allow", r.rows) for r in tried.collect()])
    out = judged.mapInArrow(score, judged.select("*").schema.add("score", "double")).drop("address")
    return out.withColumn("verdict", F.coalesce(verdict, F.when(F.col("score") >= threshold, "allow").otherwise("block")))


def best_threshold(scored: list[tuple[float, bool, int]]) -> float:
    """The score that accepted addresses reach and rejected ones miss most often, both kinds weighing the same; else 0.

    Each entry is a score, whether it is accepted, and how many rows have it.
    """
    scores, accepted, rows = np.array([x[0] for x in scored]), np.array([x[1] for x in scored], bool), np.array([x[2] for x in scored], float)
    if accepted.all() or not accepted.any():
        return 0.0
    order = np.argsort(-scores, kind="stable")
    gain = np.cumsum(np.where(accepted, rows / rows[accepted].sum(), -rows / rows[~accepted].sum())[order])
    last = np.append(scores[order][1:] < scores[order][:-1], True)
    best = int(np.argmax(np.where(last, gain, -np.inf)))
    return float(scores[order][best : best + 2].mean())


def judged_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path and rule, and whether its address is allowed."""
    return filter_urls(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url"), PAGE_RULES).drop("url")
