"""Identify the language of whole texts with multinomial naive Bayes over hashed character n-grams.

Texts are UTF-8 bytes in lower case, with a space for everything in ASCII that is no letter; the n-grams are those of
:data:`ORDERS` bytes. Training counts them for each language in one task a language, over a sample of at most
:data:`SAMPLE` documents of each. The result is one row of log-probabilities a language, which is broadcast: its size
depends on the number of languages only. Scoring adds up each text's entries for the n-grams that it has.

* A null text or one without letters is ``und`` with score 0, as is every text if there was nothing to learn from.
* Ties go to the language whose code comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm.textbytes import segments, text_buffer

ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
#: Documents of each language to learn from, about.
SAMPLE = 3000
UNKNOWN = "und"
_LETTERS = np.array([k if k >= 128 or chr(k).isalpha() else 32 for k in range(256)], np.uint8)


def gram_codes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For a range of texts at a time: the hashed n-grams of one order by position, and where each text begins.

    Positions where no n-gram of the text starts, or one that starts with two spaces, have the code ``BUCKETS``.
    """
    texts = pc.binary_join_element_wise("  ", pc.utf8_lower(texts.fill_null("")), "  ", "")
    data, offsets = text_buffer(texts)
    for first, last in segments(offsets):
        part = _LETTERS[data[offsets[first] : offsets[last]]].astype(np.uint32)
        begins = offsets[first:last] - offsets[first]
        ends = np.append(begins[1:], len(part))
        blank = np.append((part[:-1] == 32) & (part[1:] == 32), True)
        for order in ORDERS:
            code = np.full(len(part), order, np.uint32)
            for k in range(order):
                code[: len(part) - k] = code[: len(part) - k] * np.uint32(0x01000193) + part[k:]
            code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
            code[blank] = BUCKETS
            for k in range(1, order):
                code[np.maximum(ends - k, begins)] = BUCKETS
            yield first, last, begins, code


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, n, lang = np.zeros(BUCKETS + 1), 0, None
    for batch in batches:
        lang, n = batch["lang"][0].as_py(), n + batch.num_rows
        for _, _, _, code in gram_codes(batch["text"]):
            counts += np.bincount(code, minlength=BUCKETS + 1)
    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([n]), pa.array([counts[:BUCKETS].tobytes()])], ["lang", "n", "counts"])


def train(labelled: DataFrame, key: Column, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities by n-gram, from the columns ``text`` and ``lang`` of ``labelled``.

    ``key`` decides which documents of a language with more than ``sample`` are taken.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return [], np.zeros((0, BUCKETS + 1), np.float32)
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, sample / v))) for k, v in totals.items()))
    taken = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    rows = taken.select("lang", "text").groupBy("lang").applyInArrow(_count, "lang string, n long, counts binary").collect()
    rows = sorted((r for r in rows if r.lang is not None), key=lambda r: r.lang)
    counts = np.array([np.frombuffer(r.counts) for r in rows]).reshape(len(rows), BUCKETS) + 0.5
    table = np.zeros((len(rows), BUCKETS + 1), np.float32)
    table[:, :BUCKETS] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return [r.lang for r in rows], table


def predict(docs: DataFrame, languages: list[str], table: np.ndarray, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the model's probability of that language; without its text unless kept."""
    dropped = {"lang_pred", "score"} if keep_text else {text_col, "lang_pred", "score"}
    names = [x for x in docs.columns if x not in dropped]
    model = docs.sparkSession.sparkContext.broadcast(table)
    codes = np.array([*languages, UNKNOWN], object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_col]
            sums = np.zeros((len(languages), len(texts)))
            for first, last, begins, code in gram_codes(texts):
                for own, row in zip(sums, model.value):
                    own[first:last] += np.add.reduceat(row[code], begins, dtype=np.float64)
            known = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False) & (len(languages) > 0)
            best = sums.argmax(axis=0) if languages else np.zeros(len(texts), int)
            odds = np.exp(sums - sums.max(axis=0)).sum(axis=0) if languages else np.ones(len(texts))
            best[~known] = len(languages)
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in names), pa.array(codes[best], pa.string()), pa.array(np.where(known, 1 / odds, 0.0))],
                [*names, "lang_pred", "score"],
            )

    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*names, text_col])).mapInArrow(score, schema)


def document_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language by a model that learns from four fifths of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"), F.col("doc_id"))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), *model)
