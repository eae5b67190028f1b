"""Personal data in texts: patterns propose, checksums confirm, nearby words decide.

Every kind has a pattern, a check of what it matched and a score. Words close to a match
raise the score when they name its kind ("card", "phone") and lower it when they name
something else that looks alike ("order", "version"). Kinds that are certain enough by
their form stay whatever is said around them; the others need a word that supports them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.store import bound_batches

SPAN = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))
#: Characters before and after a match in which words count as nearby.
BEFORE, AFTER = 60, 30
#: Least score of a span that is reported, and what supporting or doubtful words change.
LEAST, SUPPORT, DOUBT = 0.5, 0.3, 0.2

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_ELSEWHERE = re.compile(r"\b(?:order|invoice|version|serial|part|model|isbn|bestellung|rechnung|commande|facture|pedido|factura)\b", re.I)


class Kind(NamedTuple):
    name: str
    matches: Callable[[str], Iterable[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    near: re.Pattern


def digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def luhn(number: str) -> bool:
    """Whether a string of digits ends in its Luhn check digit."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number leaves 1 when divided by 97."""
    account = account.replace(" ", "")
    return int("".join(str(int(sign, 36)) for sign in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ signs: a search for what comes before one would try
    every start in long runs of letters."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _pattern(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    find = re.compile(pattern).finditer
    return lambda text: (match.span() for match in find(text))


def _words(*names: str) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(names) + ")", re.I)


_PHONES = _words("phone", "tel", "call", "fax", "mobil", "handy", "cell", "téléphone", "teléfono", "llam", "appel", "anruf")
_CARDS = _words("card", "credit", "debit", "visa", "amex", "payment", "karte", "carte", "tarjeta")
#: In the order in which spans are listed. The first four are certain by their form.
KINDS = (
    Kind("email", _emails, lambda found: True, 0.9, _words("mail", "contact", "write", "correo", "courriel")),
    Kind(
        "ip",
        _pattern(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda found: all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found.split("."))),
        0.7,
        _words("ip", "address", "host", "server", "login", "client"),
    ),
    Kind("card", _pattern(r"[0-9]++(?:[ -][0-9]++)*+"), lambda found: 16 <= len(number := digits(found)) <= 19 and luhn(number), 0.8, _CARDS),
    Kind("phone", _pattern(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 8 <= len(digits(found)) <= 15, 0.7, _PHONES),
    Kind("iban", _pattern(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), mod_97, 0.8, _words("iban", "account", "bank", "konto", "compte", "cuenta")),
    Kind("short_card", _pattern(r"(?<![0-9])[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{3,5}(?![0-9])"), lambda found: luhn(digits(found)), 0.3, _CARDS),
    Kind("local_phone", _pattern(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"), lambda found: True, 0.3, _PHONES),
)
CERTAIN = tuple(kind.name for kind in KINDS[:4])


def personal_data(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span, kind by kind, in order of their starts."""
    spans: list[tuple[str, int, int, float]] = []
    for kind in KINDS:
        certain = kind.name in CERTAIN
        found = [(start, end) for start, end in kind.matches(text) if kind.valid(text[start:end])]
        for start, end in found if certain else _apart(found, spans):
            around = text[max(0, start - BEFORE) : start] + " " + text[end : end + AFTER]
            score = kind.score + SUPPORT * bool(kind.near.search(around)) - DOUBT * bool(_ELSEWHERE.search(around))
            if certain or score >= LEAST:
                spans.append((kind.name, start, end, min(1.0, max(LEAST, score))))
    return spans


def _apart(found: list[tuple[int, int]], spans: list[tuple[str, int, int, float]]) -> Iterator[tuple[int, int]]:
    """The ranges found, given in order, that share no character with any span."""
    others = iter(sorted((start, end) for _, start, end, _ in spans))
    other, reached = next(others, None), 0
    for start, end in found:
        while other and other[0] < end:
            reached = max(reached, other[1])
            other = next(others, None)
        if reached <= start:
            yield start, end


def find_personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """Add the spans of personal data in whole texts, as an array of kind, start, end and score.

    Positions count code points from 0, the end exclusive. Kinds are those of ``KINDS``;
    spans of the first four may overlap each other, the rest only take free places. Null and
    empty texts have an empty array. A column named ``spans_column`` is replaced.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop(spans_column)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), span)) for span in personal_data(text.as_py() or "")] for text in batch.column(text_column)]
            yield pa.record_batch([*batch.columns, pa.array(found, kind)], [*batch.schema.names, spans_column])

    return docs.mapInArrow(find, T.StructType([*docs.schema, T.StructField(spans_column, SPAN)]))
