"""Language identification.

Two detectors:

* :class:`LanguageIdentifier` learns from labelled documents: character 1- to
  3-grams of the whole text, hashed into a fixed number of features, feed
  MLlib's multinomial naive Bayes. Each task counts the n-grams of its texts
  in arrays, so no n-gram ever becomes a string of its own; the model's size
  is classes x features whatever the corpus size, and scoring is a per-row
  sum with no join.
* :func:`common_word_language` needs no training data: it counts each
  language's most common function words in a message. It serves chat jobs
  that read no labelled corpus.

Both give ``unknown`` for text without letters, where detection fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import text
from lobbylens.llm.textbytes import segments, text_buffer

NUM_FEATURES = 1 << 18
#: Characters of the longest n-grams that the identifier counts.
LONGEST = 3


def padded_text(value: Column) -> Column:
    """Lower-cased text with runs of white space collapsed and one space at each end."""
    return F.concat(F.lit(" "), F.lower(F.regexp_replace(value, r"\s+", " ")), F.lit(" "))


def char_ngrams(padded: Column, max_n: int = 3) -> Column:
    """All overlapping character n-grams (1 <= n <= max_n) of an already padded text column.

    Each order is one linear regex scan: a zero-width lookahead at every
    position captures the next n characters, so the cost grows with the
    text's length (positional substrings of UTF-8 text would cost its square).
    """
    grams = [F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in range(1, max_n + 1)]
    return F.concat(*grams)


def with_ngrams(df: DataFrame, text: Column, out_col: str = "_grams") -> DataFrame:
    """Add ``out_col``, the character n-grams of ``text`` that :class:`LanguageIdentifier` counts, to look at them."""
    padded = df.withColumn("_padded", padded_text(text))
    return padded.withColumn(out_col, char_ngrams(F.col("_padded"), LONGEST)).drop("_padded")


def hashed_features(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The feature of each stretch of bytes, as MLlib's ``HashingTF`` numbers strings (32-bit Murmur3).

    ``words`` is what :func:`four_bytes` gives for the bytes.
    """
    code = np.full(len(begins), 42, np.uint32)
    for done in range(0, int(sizes.max(initial=0)), 4):
        left = np.clip(sizes - done, 0, 4)
        word = words[np.minimum(begins + done, len(words) - 1)] & _FIRST_BYTES[left]
        word *= np.uint32(0xCC9E2D51)
        word = (word << np.uint32(15)) | (word >> np.uint32(17))
        code ^= word * np.uint32(0x1B873593)
        whole = np.flatnonzero(left == 4)
        if len(whole):
            own = code[whole]
            code[whole] = ((own << np.uint32(13)) | (own >> np.uint32(19))) * np.uint32(5) + np.uint32(0xE6546B64)
    code ^= sizes.astype(np.uint32)
    code ^= code >> np.uint32(16)
    code *= np.uint32(0x85EBCA6B)
    code ^= code >> np.uint32(13)
    code *= np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(16)
    return code & np.uint32(NUM_FEATURES - 1)


def four_bytes(data: np.ndarray) -> np.ndarray:
    """The four bytes from each position on as one number, the first one lowest."""
    wide = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    return wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)


_FIRST_BYTES = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


@cache
def _ascii_features(length: int) -> np.ndarray:
    """The features of all n-grams of ASCII characters, numbered by seven bits a character."""
    place = np.arange(1 << 7 * length, dtype=np.uint32)
    words = sum(((place >> np.uint32(7 * (length - 1 - k))) & np.uint32(127)) << np.uint32(8 * k) for k in range(length))
    return hashed_features(words, np.arange(len(place)), np.full(len(place), length))


def ngram_features(padded: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For a range of padded texts at a time: the features of their n-grams of one length, and where each text begins.

    There is an entry for every character; where too few follow for an n-gram it is :data:`NUM_FEATURES`.
    """
    data, offsets = text_buffer(padded)
    for first, last in segments(offsets):
        part = data[offsets[first] : offsets[last]]
        words = four_bytes(part)
        chars = np.append(np.flatnonzero((part & 0xC0) != 0x80), len(part))
        bounds = np.searchsorted(chars, offsets[first : last + 1] - offsets[first])
        begins, ends = bounds[:-1], bounds[1:]
        leads = part[chars[:-1]]
        place, wider = np.zeros(len(leads), np.uint32), np.zeros(len(leads), bool)
        for length in range(1, LONGEST + 1):
            whole = max(len(leads) - length + 1, 0)
            last_char = leads[length - 1 :]
            place = (place[:whole] << np.uint32(7)) | (last_char & 127)
            wider = wider[:whole] | (last_char > 127)
            features = np.full(len(leads), NUM_FEATURES, np.uint32)
            features[:whole] = _ascii_features(length)[place]
            others = np.flatnonzero(wider)
            features[others] = hashed_features(words, chars[others], chars[others + length] - chars[others])
            for k in range(1, length):
                features[np.maximum(ends - k, begins)] = NUM_FEATURES
            yield first, last, begins, features


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language of a task: its texts and how often each n-gram occurs in one of them on average."""
    texts, counts = {}, {}
    for batch in batches:
        languages = batch["_lang"].to_numpy(zero_copy_only=False)
        for name in set(languages):
            own = batch["_padded"].filter(pa.array(languages == name))
            texts[name] = texts.get(name, 0) + len(own)
            total = counts.setdefault(name, np.zeros(NUM_FEATURES + 1))
            for *_, features in ngram_features(own):
                total += np.bincount(features, minlength=NUM_FEATURES + 1)
    for name, total in counts.items():
        mean = pa.array([total[:NUM_FEATURES] / texts[name]], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([float(texts[name])]), mean], ["_lang", "_texts", "_mean"])


@dataclass
class LanguageIdentifier:
    """A fitted character n-gram naive Bayes model with its label names."""

    nb_model: object
    labels: list[str]

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 1.0):
        """Learn from ``docs`` rows with non-NULL text and language.

        Texts are spread evenly first, as a source written as one large row group would be counted in a single task.
        """
        from pyspark.ml.classification import NaiveBayes
        from pyspark.ml.feature import StringIndexer, VectorSizeHint
        from pyspark.ml.functions import array_to_vector

        usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
        labelled = usable.select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
        indexer = StringIndexer(inputCol="_lang", outputCol="_label", stringOrderType="alphabetAsc").fit(labelled.select("_lang"))
        padded = labelled.hint("rebalance").select(padded_text(F.col("_text")).alias("_padded"), "_lang")
        counted = padded.mapInArrow(_counted, "_lang string, _texts double, _mean array<double>")
        # A row stands for all texts of a language in a task: their mean, weighed by their number, adds up to their sum.
        features = indexer.transform(counted).select("_label", "_texts", array_to_vector("_mean").alias("_features"))
        # Without the hint, training would count the texts once more to see how long a vector is.
        features = VectorSizeHint(inputCol="_features", size=NUM_FEATURES, handleInvalid="optimistic").transform(features)
        nb = NaiveBayes(featuresCol="_features", labelCol="_label", weightCol="_texts", smoothing=smoothing, modelType="multinomial",
                        predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw")
        return cls(nb.fit(features), list(indexer.labels))

    def save(self, path: str) -> None:
        """Store the model and its labels in the new folder ``path``."""
        from pyspark.ml import PipelineModel
        from pyspark.ml.feature import IndexToString

        PipelineModel([self.nb_model, IndexToString(inputCol="_pred", outputCol="_lang", labels=self.labels)]).write().save(path)

    @classmethod
    def load(cls, path: str) -> LanguageIdentifier:
        from pyspark.ml import PipelineModel

        model, names = PipelineModel.load(path).stages
        return cls(model, list(names.getLabels()))

    def detect(self, df: DataFrame, text_col: str, out_col: str = "language", allow_unknown: bool = True) -> DataFrame:
        """Add ``out_col``: the predicted language code.

        With ``allow_unknown``, text without letters gives ``unknown`` instead
        of the model's guess.
        """
        language = self._likeliest(df.sparkSession)(F.col("_padded"))
        if allow_unknown:
            language = F.when(text.has_letter(F.col(text_col)), language).otherwise(F.lit(config.UNKNOWN_LANGUAGE))
        padded = df.hint("rebalance").withColumn("_padded", padded_text(F.coalesce(F.col(text_col), F.lit(""))))
        return padded.withColumn("_language", language).select(*df.columns, F.col("_language").alias(out_col))

    def _likeliest(self, spark: SparkSession):
        """A column function from padded text to the likeliest language."""
        chances = np.zeros((len(self.labels), NUM_FEATURES + 1))
        chances[:, :NUM_FEATURES] = self.nb_model.theta.toArray()
        model = spark.sparkContext.broadcast((self.nb_model.pi.toArray(), chances))
        names = np.array(self.labels, object)

        @F.arrow_udf("string")
        def likeliest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            first_odds, table = model.value
            for texts in batches:
                odds = np.repeat(first_odds[:, None], len(texts), axis=1)
                for first, last, begins, features in ngram_features(texts):
                    for own, row in zip(odds, table):
                        own[first:last] += np.add.reduceat(row[features], begins)
                yield pa.array(names[odds.argmax(axis=0)], pa.string())

        return likeliest


# Function words per language (lower case), for detection without a corpus.
COMMON_WORDS: dict[str, tuple[str, ...]] = {
    "en": ("the", "and", "is", "you", "that", "it", "this", "what", "why", "who", "just", "again", "really",
           "there", "here", "one", "with", "are", "not", "now", "but", "we", "so"),
    "de": ("der", "die", "das", "und", "ist", "nicht", "ich", "wir", "ihr", "wer", "noch", "schon", "mal",
           "aber", "warum", "immer", "jetzt", "ganz", "wieder", "danke", "runde", "karte", "gegner"),
    "fr": ("le", "la", "les", "et", "est", "pas", "vous", "nous", "qui", "merci", "vraiment", "ici", "bien",
           "deja", "pourquoi", "manche", "equipe", "mais", "encore", "tres", "carte"),
    "es": ("el", "los", "las", "y", "que", "porque", "nosotros", "ustedes", "pero", "otra", "siempre", "con",
           "mapa", "ronda", "muy", "genial", "gracias", "ahora", "equipo", "otro"),
    "pt": ("o", "os", "e", "nao", "sempre", "novo", "obrigado", "mapa", "voce", "muito", "agora", "time",
           "mais", "ainda", "rodada", "nos", "isso", "bom"),
    "pl": ("nie", "teraz", "druzyna", "jeszcze", "dzieki", "zawsze", "juz", "dlaczego", "kto", "ale", "mapa",
           "runda", "tak", "jest", "znowu", "bardzo", "dobrze"),
    "ru": ("уже", "команда", "мы", "не", "еще", "карта", "но", "спасибо", "всегда", "почему", "кто", "сейчас",
           "опять", "очень", "раунд", "да", "нет", "это"),
    "it": ("il", "che", "non", "sempre", "grazie", "squadra", "ancora", "perche", "adesso", "mappa", "molto",
           "bene", "noi", "voi", "round"),
    "nl": ("de", "het", "een", "niet", "wij", "jullie", "waarom", "altijd", "nog", "weer", "kaart", "ronde",
           "bedankt", "echt", "hier", "nu"),
    "sv": ("och", "inte", "vi", "ni", "varfor", "alltid", "igen", "karta", "tack", "verkligen", "nu", "har",
           "lag", "runda"),
}


def common_word_language(value: Column, words: dict[str, tuple[str, ...]] = COMMON_WORDS) -> Column:
    """Language whose function words occur most often in the text; ties go to the first listed language.

    Text without letters, or without any listed word, gives ``unknown``.
    """
    def likeliest(tokens: Column) -> Column:
        hits = [
            F.struct(F.size(F.filter(tokens, _one_of(ws))).alias("n"), F.lit(-i).alias("order"), F.lit(code).alias("code"))
            for i, (code, ws) in enumerate(words.items())
        ]
        return F.greatest(*hits)

    tokens = F.split(F.lower(F.coalesce(value, F.lit(""))), r"[^\p{L}]+")
    # Inside a lambda its argument is a value: the words are split once, not anew for each language.
    best = F.transform(F.array(tokens), likeliest)
    return F.get(F.transform(best, lambda x: F.when(x["n"] > 0, x["code"]).otherwise(F.lit(config.UNKNOWN_LANGUAGE))), F.lit(0))


def _one_of(words: tuple[str, ...]):
    return lambda t: t.isin(*words)


#: Words that a message without any known function word needs before the trained model may name its language.
MODEL_WORDS = 8


def chat_language(value: Column, by_model: Column) -> Column:
    """The language of a chat message: by function words, by script, or else by a model that knows few languages.

    A long message without a function word of any listed language, in the letters that western European languages use,
    takes ``by_model``; a short one is ``unknown``.
    """
    words = F.regexp_count(value, F.lit(r"\p{L}+"))
    other_letters = value.rlike(r"[\p{L}&&[^a-zA-ZàâäæáçéèêëîïíñôöœóßùûüúÿÀÂÄÆÁÇÉÈÊËÎÏÍÑÔÖŒÓÙÛÜÚŸ]]")
    without = (
        F.when(value.rlike(r"\p{IsCyrillic}"), "ru")
        .when((words >= MODEL_WORDS) & ~other_letters, by_model)
        .otherwise(config.UNKNOWN_LANGUAGE)
    )
    return F.coalesce(F.nullif(common_word_language(value), F.lit(config.UNKNOWN_LANGUAGE)), without)
