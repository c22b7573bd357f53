"""Find personal data in texts.

Regular expressions propose spans. A validator then confirms each: the Luhn sum of card numbers, the remainder by 97 of
bank account numbers, the ranges of address parts and digit counts. What is confirmed starts with its kind's score, which
context words near the span raise or lower; spans that end up with at least :data:`LEAST_SCORE` are returned.

The exact kinds (:data:`EXACT`) are returned whenever they are confirmed; context only ranks them. The others lean on
context and never overlap a span of an exact kind.

* Within a kind, spans are leftmost and do not overlap; a proposal that fails is passed over whole.
* Positions count characters, not bytes. Every pattern reads a text in one pass, however long its words or numbers are.
* A null or empty text has no spans. Other columns pass through; a column named like the result is replaced.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

LEAST_SCORE = 0.5
#: Characters before and after a span in which context words count.
CONTEXT = 40
SPAN = StructType().add("kind", "string").add("start", "long").add("end", "long").add("score", "double")
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

#: Length of a bank account number by country (ISO 13616).
IBAN_LENGTHS = {
    "AD": 24, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GI": 23, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27,
    "TR": 26,
}


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def luhn(number: str) -> bool:
    """Whether a string of digits passes the check sum of payment cards."""
    twice = "0246813579"
    return sum(int(twice[int(x)] if k % 2 else x) for k, x in enumerate(reversed(number))) % 10 == 0


def _card(found: str) -> int:
    digits = _digits(found) if len(found) < 40 else ""
    return len(found) if 13 <= len(digits) <= 19 and luhn(digits) else 0


def _ip(found: str) -> int:
    parts = [x.lstrip("0") for x in found.split(".")]
    return len(found) if all(len(x) < 4 and int(x or 0) <= 255 for x in parts) else 0


def _iban(found: str) -> int:
    """The length of the account number that ``found`` begins with."""
    places = [k for k, x in enumerate(found) if x != " "][: IBAN_LENGTHS.get(found[:2], 0)]
    number = "".join(found[k] for k in places)
    right = places and len(number) == IBAN_LENGTHS[found[:2]] and int("".join(str(int(x, 36)) for x in number[4:] + number[:4])) % 97 == 1
    return places[-1] + 1 if right else 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``. Its left part is read backwards, so long words without an ``@`` cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where it may stand, how much of a proposal is confirmed, and what its context says."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], int]
    score: float
    supported_by: frozenset[str]
    opposed_by: frozenset[str] = frozenset()


_PHONE_WORDS = frozenset("phone telephone tel call fax mobile cell whatsapp sms telefon handy anruf teléfono móvil llamar téléphone portable appeler".split())
_NUMBER_WORDS = frozenset("order invoice isbn serial version ticket article item part model bestellung pedido commande".split())

EXACT = (
    Kind("email", _emails, len, 0.9, frozenset("mail email e-mail contact kontakt correo courriel".split())),
    # A number begins where its run of digits does, so a long run is read once.
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _ip, 0.6, frozenset("ip address host login adresse dirección".split()), frozenset(("version", "release"))),
    Kind("card", _matches(r"[0-9](?:[\x20-]?[0-9])++"), _card, 0.7, frozenset("card visa mastercard credit debit karte tarjeta carte cvv".split()), _NUMBER_WORDS),
    Kind("phone", _matches(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda found: len(found) * (9 <= len(_digits(found)) <= 15), 0.7, _PHONE_WORDS, _NUMBER_WORDS),
)
BY_CONTEXT = (
    Kind("iban", _matches(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}"), _iban, 0.8, frozenset("iban account bank konto cuenta compte".split())),
    Kind(
        "social_security", _matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"), len, 0.4,
        frozenset("ssn social security".split()), _NUMBER_WORDS,
    ),
    Kind(
        "local_phone", _matches(r"(?<![0-9+().-])\(?[0-9]{2,5}\)?[\x20./-]{1,2}[0-9]{3,8}(?:[\x20.-][0-9]{2,4}){0,3}(?![0-9])"),
        lambda found: len(found) * (8 <= len(_digits(found)) <= 12), 0.3, _PHONE_WORDS, _NUMBER_WORDS,
    ),
)


def _scored(kind: Kind, text: str, start: int, end: int) -> float:
    near = set(re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)*", f"{text[max(0, start - CONTEXT) : start]} {text[end : end + CONTEXT]}".lower()))
    return min(1.0, max(0.0, kind.score + 0.3 * bool(near & kind.supported_by) - 0.3 * bool(near & kind.opposed_by)))


def spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive) and score of all personal data in ``text``, by kind, then start."""
    out: list[tuple[str, int, int, float]] = []
    if not text:
        return out
    for kind in EXACT:
        for start, end in kind.propose(text):
            if kind.confirm(text[start:end]):
                out.append((kind.name, start, end, max(LEAST_SCORE, _scored(kind, text, start, end))))
    exact = sorted(x[1:3] for x in out)
    starts, ends = [x for x, _ in exact], list(accumulate((x for _, x in exact), max))
    for kind in BY_CONTEXT:
        for start, most in kind.propose(text):
            end = start + kind.confirm(text[start:most])
            before = bisect_left(starts, end)
            if end > start and not (before and ends[before - 1] > start):
                score = _scored(kind, text, start, end)
                if score >= LEAST_SCORE:
                    out.append((kind.name, start, end, score))
    return out


def masked(text: str, found: list[tuple[str, int, int, float]]) -> str:
    """``text`` with every span replaced by its kind, such as ``<email>``; of overlapping spans the first names both."""
    parts, done = [], 0
    for name, start, end, _ in sorted(found, key=lambda x: x[1:3]):
        if start >= done:
            parts += [text[done:start], f"<{name}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, text_col: str = "text", mask: bool = False) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end and score of each; with ``mask``, texts name the kinds in their place."""
    names = [x for x in docs.columns if x not in ("spans", text_col)]
    texts = [text_col] if mask else []

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, changed = [], []
            for text in (x.as_py() for x in batch[text_col]):
                found.append(spans(text))
                if mask:
                    changed.append(masked(text, found[-1]) if found[-1] else text)
            rows = pa.array([[dict(zip(("kind", "start", "end", "score"), x)) for x in own] for own in found], _SPAN)
            kept = [pa.array(changed, pa.string())] if mask else []
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), *kept, rows], [*names, *texts, "spans"])

    schema = docs.select(*names, *texts).schema.add("spans", ArrayType(SPAN))
    return docs.select(*names, text_col).mapInArrow(find, schema)


def span_list(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many spans of each exact kind it holds, their SHA-256, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
    exact = [kind.name for kind in EXACT]
    counts = [F.expr(f"CAST(size(filter(spans, x -> x.kind = '{name}')) AS LONG) AS n_{name}") for name in exact]
    base = span_list(F.filter("spans", lambda x: x["kind"].isin(exact)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
