"""Three-class sentiment scores (positive, neutral, negative) for chat messages.

:func:`score_with_model` runs a caller-supplied model in Arrow batches on the
executors (an iterator pandas UDF, so the model loads once per task).
:class:`SentimentModel` learns from labelled messages and runs inside Spark.
:func:`lexicon_scores` is the offline fallback when no trained model can be
loaded: word and emoticon hits turned into probabilities with native
expressions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.textbytes import segments, text_buffer
from lobbylens.operators.language import four_bytes, hashed_features, padded_text
from lobbylens.sources.store import checkpointed

SCORES_TYPE = "struct<positive:double,neutral:double,negative:double>"

# Positive and negative chat words in the community's languages (lower case).
POSITIVE_WORDS: tuple[str, ...] = (
    "good", "great", "nice", "best", "love", "fun", "gg", "ggwp", "wp", "thanks", "thank", "ty", "awesome", "cool",
    "well", "glhf", "gj", "lol", "haha", "win", "won", "like", "happy", "amazing", "fantastic",
    "gut", "super", "danke", "toll", "geil", "schön", "spaß",
    "bien", "merci", "génial", "genial", "bon", "bravo", "super", "gracias", "bueno", "buena", "excelente",
    "obrigado", "obrigada", "bom", "boa", "legal", "ótimo",
    "dzieki", "dzięki", "dobrze", "dobra", "super", "świetnie",
    "спасибо", "хорошо", "отлично", "круто", "класс",
    "grazie", "bello", "bravo", "ottimo", "bedankt", "mooi", "goed", "tack", "bra",
)
NEGATIVE_WORDS: tuple[str, ...] = (
    "bad", "hate", "terrible", "awful", "worst", "lag", "laggy", "noob", "trash", "stupid", "boring", "unfair",
    "cheater", "cheat", "hack", "hacker", "sucks", "suck", "annoying", "broken", "lose", "lost", "ez", "rip", "wtf",
    "schlecht", "scheiße", "mist", "nervig", "blöd",
    "nul", "mauvais", "merde", "nulle", "malo", "mala", "basura", "horrible", "odio",
    "ruim", "lixo", "péssimo", "źle", "słabo", "beznadzieja",
    "плохо", "ужасно", "лаг", "отстой", "нуб",
    "brutto", "schifo", "slecht", "dåligt",
)
POSITIVE_EMOTICONS = r":\)|:-\)|:D|:-D|\bxD\b|<3|\^\^|:P"
NEGATIVE_EMOTICONS = r":\(|:-\(|:'\(|D:|>:\("


def lexicon_scores(value: Column) -> Column:
    """Struct of positive, neutral and negative probabilities from word and emoticon hits.

    Each hit adds weight 2 to its class on top of a baseline of 1 for
    positive and negative and 2 for neutral; the three weights are then
    normalised, so they lie in [0, 1] and sum to 1. Equal texts score equally.
    """
    v = F.coalesce(value, F.lit(""))
    tokens = F.split(F.lower(v), r"[^\p{L}\p{N}]+")
    pos = F.size(F.filter(tokens, lambda t: t.isin(*POSITIVE_WORDS))) + F.regexp_count(v, F.lit(POSITIVE_EMOTICONS))
    neg = F.size(F.filter(tokens, lambda t: t.isin(*NEGATIVE_WORDS))) + F.regexp_count(v, F.lit(NEGATIVE_EMOTICONS))
    wp = F.lit(1.0) + 2 * pos
    wn = F.lit(1.0) + 2 * neg
    wz = F.lit(2.0)
    total = wp + wn + wz
    return F.struct((wp / total).alias("positive"), (wz / total).alias("neutral"), (wn / total).alias("negative"))


def score_with_model(load_model: Callable[[], Callable[[list[str]], list[dict]]]) -> Callable[[Column], Column]:
    """An Arrow-batched scorer column function around a caller-supplied model.

    ``load_model()`` runs once per task on the executor and returns a callable
    mapping a list of texts to a list of {"positive", "neutral", "negative"}
    probabilities. Probabilities are renormalised to sum to 1.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(SCORES_TYPE)
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for texts in batches:
            out = pd.DataFrame(model(texts.fillna("").tolist()), columns=["positive", "neutral", "negative"]).astype(float)
            out = out.div(out.sum(axis=1).where(lambda s: s > 0, 1.0), axis=0)
            yield out

    return scores


CLASSES = ("positive", "neutral", "negative")
NUM_FEATURES = 1 << 17
#: Characters of the n-grams that the model looks at.
NGRAMS = (2, 3, 4)
#: Bytes from a character on that hold the longest n-gram.
_REACH = 16


def _features(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The feature of each stretch of ``data``. Short stretches are hashed apart from long ones, which take more steps."""
    words, out, done, most = four_bytes(data), np.zeros(len(begins), np.int64), 0, _REACH
    while done < sizes.max(initial=0):
        own = np.flatnonzero((sizes > done) & (sizes <= most))
        out[own] = hashed_features(words, begins[own], sizes[own])
        done, most = most, 4 * most
    return out & (NUM_FEATURES - 1)


def _ngram_terms(padded: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and features of the character n-grams of padded texts.

    A character of two UTF-16 units, such as most emoticons, also begins n-grams with its second unit, which reads ``?``.
    """
    data, offsets = text_buffer(padded)
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    row = np.searchsorted(offsets, chars[:-1], "right") - 1
    ends = np.searchsorted(chars, offsets[1:])[row]
    wide = np.flatnonzero(data[chars[:-1]] >= 0xF0)
    seconds = np.append(data, np.zeros(_REACH, np.uint8))[chars[wide][:, None] + 3 + np.arange(_REACH)]
    seconds[:, 0] = ord("?")
    both = np.concatenate([data, seconds.ravel()])
    for length in NGRAMS:
        first = np.flatnonzero(np.arange(len(row)) + length <= ends)
        place = np.flatnonzero(wide + length <= ends[wide])
        second = wide[place]
        begins = np.concatenate([chars[first], len(data) + _REACH * place])
        sizes = np.concatenate([chars[first + length] - chars[first], chars[second + length] - chars[second] - 3])
        yield np.concatenate([row[first], row[second]]), _features(both, begins, sizes)


def _word_terms(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and features of the words, each after ``w:``, and word pairs of texts with one space between words."""
    data, offsets = text_buffer(words)
    spaces, filled = np.flatnonzero(data == ord(" ")), np.diff(offsets) > 0
    begins = np.sort(np.concatenate([offsets[:-1][filled], spaces + 1]))
    ends = np.sort(np.concatenate([offsets[1:][filled], spaces]))
    row = np.searchsorted(offsets, begins, "right") - 1
    marked = np.insert(data, np.repeat(begins, 2), np.tile(np.frombuffer(b"w:", np.uint8), len(begins)))
    yield row, _features(marked, begins + 2 * np.arange(len(begins)), ends - begins + 2)
    pair = np.flatnonzero(row[1:] == row[:-1])
    yield row[pair], _features(data, begins[pair], ends[pair + 1] - begins[pair])


def _found(padded: pa.Array, words: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For a range of texts at a time: every feature that each has, once, in order, with the text's number in the range."""
    for first, last in segments(text_buffer(padded)[1]):
        part = slice(first, last)
        terms = [*_ngram_terms(padded[part]), *_word_terms(words[part])]
        codes = np.sort(np.concatenate([row * NUM_FEATURES + feature for row, feature in terms]))
        codes = codes[np.diff(codes, prepend=-1) > 0]
        yield first, last, codes // NUM_FEATURES, codes % NUM_FEATURES


@F.arrow_udf(VectorUDT())
def _message_features(padded: pa.Array, words: pa.Array) -> pa.Array:
    """A sparse vector for each text, with a one for every feature that it has."""
    sizes, found, count = np.zeros(len(padded) + 1, np.int64), [np.zeros(0, np.int64)], len(padded)
    for first, last, row, features in _found(padded, words):
        sizes[first + 1 : last + 1] = np.bincount(row, minlength=last - first)
        found.append(features)
    bounds, found = pa.array(np.cumsum(sizes), pa.int32()), np.concatenate(found)
    lists = [pa.ListArray.from_arrays(bounds, x) for x in (pa.array(found, pa.int32()), pa.array(np.ones(len(found))))]
    columns = [pa.array(np.zeros(count, np.int8)), pa.array(np.full(count, NUM_FEATURES, np.int32)), *lists]
    return pa.StructArray.from_arrays(columns, ["type", "size", "indices", "values"])


@dataclass
class SentimentModel:
    """Logistic regression over hashed words, word pairs and character n-grams of a message in lower case.

    The terms are hashed as MLlib's ``HashingTF`` does, but in arrays, so no term becomes a string of its own.
    """

    regression: object

    @staticmethod
    def _terms_of(text_col: str) -> tuple[Column, Column]:
        """The text as its n-grams are cut from it, and its words."""
        value = F.coalesce(text_col, F.lit(""))
        return padded_text(value), F.trim(F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]+", " "))

    @classmethod
    def with_features(cls, df: DataFrame, text_col: str) -> DataFrame:
        """``df`` with the vector ``_features`` that the model learns from."""
        return df.withColumn("_features", _message_features(*cls._terms_of(text_col)))

    @classmethod
    def fit(cls, labelled: DataFrame, text_col: str = "message", label_col: str = "sentiment") -> SentimentModel:
        """Learn from rows whose label is one of :data:`CLASSES`.

        Rows are dealt evenly first: each step of the training reads them all, and a source may hold them in one large row group.
        """
        from pyspark.ml.classification import LogisticRegression

        label = F.array_position(F.array(*map(F.lit, CLASSES)), F.col(label_col)) - 1
        known = labelled.where(F.col(label_col).isin(*CLASSES)).select(text_col, label.cast("double").alias("_label"))
        rows = cls.with_features(known.repartition(labelled.sparkSession.sparkContext.defaultParallelism), text_col)
        regression = LogisticRegression(
            featuresCol="_features", labelCol="_label", predictionCol="_class", probabilityCol="_chances",
            rawPredictionCol="_raw", family="multinomial", regParam=0.02, standardization=False, maxIter=60,
        )
        return cls(regression.fit(checkpointed(rows.select("_features", "_label"))))

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """``df`` with the probability of each class.

        Only the weights of a message's own features are looked up. The regression keeps them as a sparse matrix, which its
        own scoring goes through from end to end for every message.
        """
        learned = self.regression.interceptVector.toArray(), self.regression.coefficientMatrix.toArray()
        model = df.sparkSession.sparkContext.broadcast(learned)

        @F.arrow_udf("array<double>")
        def chances(padded: pa.Array, words: pa.Array) -> pa.Array:
            first_odds, weights = model.value
            # A class that no training row had has no place among the weights.
            out = np.zeros((len(padded), len(CLASSES)))
            odds = np.repeat(first_odds[None], len(padded), axis=0)
            for first, last, row, features in _found(padded, words):
                for k, own in enumerate(weights):
                    odds[first:last, k] += np.bincount(row, own[features], last - first)
            # If all training rows were of one class, its odds are infinite.
            odds = np.minimum(odds, np.finfo(float).max)
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            out[:, : odds.shape[1]] = odds / odds.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * len(CLASSES), pa.int32()), pa.array(out.ravel()))

        scored = df.withColumn("_chances", chances(*self._terms_of(text_col)))
        return scored.select(*df.columns, *[F.get("_chances", F.lit(k)).alias(c) for k, c in enumerate(CLASSES)])

    def save(self, path: str) -> None:
        from pyspark.ml import PipelineModel

        PipelineModel([self.regression]).write().save(path)

    @classmethod
    def load(cls, path: str) -> SentimentModel:
        from pyspark.ml import PipelineModel

        return cls(PipelineModel.load(path).stages[-1])


def likeliest_class() -> Column:
    """The class with the highest probability of a row with all three; ties go to the first of :data:`CLASSES`."""
    best = F.greatest(*CLASSES)
    return F.when(F.col("positive") == best, "positive").when(F.col("neutral") == best, "neutral").otherwise("negative")


def with_scores(
    df: DataFrame, text_col: str, scorer: Callable[[Column], Column] | SentimentModel | None = None
) -> DataFrame:
    """Add positive, neutral and negative columns from ``scorer`` (the lexicon when None)."""
    if isinstance(scorer, SentimentModel):
        return scorer.score(df, text_col)
    scored = (scorer or lexicon_scores)(F.col(text_col))
    return df.withColumn("_scores", scored).select(*df.columns, "_scores.positive", "_scores.neutral", "_scores.negative")
