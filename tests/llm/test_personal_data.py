"""Personal data in made-up texts; no address, number or account in this file is anybody's."""

from __future__ import annotations

import random
import re

from marketlens.llm.personal_data import digits, find_personal_data, luhn, mod_97, personal_data

#: What each certain kind is, as plain expressions with checks of their matches.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda found: 16 <= len(digits(found)) <= 19 and luhn(digits(found))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= len(digits(found)) <= 15),
}


def _plain(text):
    return [(kind, *match.span()) for kind, (pattern, valid) in PLAIN.items() for match in re.finditer(pattern, text) if valid(match[0])]


def _certain(text):
    return [span[:3] for span in personal_data(text) if span[0] in PLAIN]


def test_equals_plain_patterns():
    chance = random.Random(8)
    parts = ["a", "Z9", "@", ".", "-", "+", "%", " ", "1", "25", "256", "4", "(", ")", "é", "a@b.c", "10.0.0.7", "+49 30 1234567", "4111 1111 1111 1111", "378282246310005"]
    for _ in range(30_000):
        text = "".join(chance.choices(parts, k=chance.randrange(1, 25)))
        assert _certain(text) == _plain(text), text


def test_long_texts():
    for text in ("a" * 2_000_000, "7" * 2_000_000, "1 " * 1_000_000, "@" * 1_000_000, "+1" + "(" * 1_000_000, "1." * 1_000_000, "a@" * 500_000):
        assert [span for span in personal_data(text) if span[0] != "ip"] == []
    text = "x" * 1_000_000 + "@y." + "z" * 1_000_000
    assert _certain(text) == [("email", 0, len(text))]


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("DE89 3704 0044 0532 0130 00") and not mod_97("DE88370400440532013000")
    kinds = lambda text: [span[0] for span in personal_data(text)]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00.") == ["iban"]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00.") == []
    assert kinds("my card 378282246310005") == ["short_card"] and kinds("number 378282246310005") == []
    assert kinds("call (212) 555-0147") == ["local_phone"] and kinds("order (212) 555-0147") == []
    # The same number with its country code is certain and leaves no place for the other kind.
    assert kinds("call +1 (212) 555-0147") == ["phone"]
    high, low = (personal_data(text)[0][3] for text in ("my card is 4111111111111111", "invoice 4111111111111111"))
    assert high > 0.8 > low


def test_columns_and_odd_rows(spark):
    texts = ["é a@b.cd", None, "", "nothing", "é a@b.cd"]
    docs = spark.createDataFrame([(i, text, "s", None) for i, text in enumerate(texts)], "doc_id long, text string, kind string, spans string")
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    assert [[tuple(span)[:3] for span in row.spans] for row in rows] == [[("email", 2, 8)], [], [], [], [("email", 2, 8)]]
    assert [row.text for row in rows] == texts and rows[0].kind == "s"
    assert find_personal_data(docs.limit(0)).count() == 0
