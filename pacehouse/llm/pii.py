"""Personal data: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, read_table

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]

# The host part; the name before the @ is found by walking back, which keeps the search
# linear on long runs of name characters.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
DIGIT = re.compile(r"[0-9]")

# What a span of a kind scores by its form alone, and the least score that reports it.
FORM_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4}
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
# Words near a span that speak for its kind.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|mobile|tel\b", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte", re.I),
    "ssn": re.compile(r"social|ssn|security", re.I),
}


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of international bank account numbers."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for host in EMAIL_HOST.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < host.start():
            last = host.end()
            yield start, last


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _at_most_255(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Accounts may be written in groups, and a following capital word looks like one more.

    So the longest leading part that ends with a group and passes the check is taken. Where none
    does, an account may still begin at the next group.
    """
    start = 0
    while match := IBAN.search(text, start):
        start = match.start() + 1
        words = match[0].split(" ")
        for n in range(len(words), 0, -1):
            account = "".join(words[:n])
            if 15 <= len(account) <= 34 and mod_97(account):
                start = match.start() + len(" ".join(words[:n]))
                yield match.start(), start
                break


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of what looks like personal data, by kind, then start.

    Offsets count code points. Emails, IP addresses, cards and phone numbers whose form and
    checksum hold are always reported; bank accounts and social security numbers must reach
    LEAST_SCORE, for which the weaker form needs a telling word nearby.
    """
    found = [("email", *s) for s in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(_at_most_255(p) for p in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text)
                  if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 9 <= len(_digits(m[0])) <= 15]
        found += [("iban", *s) for s in ibans(text)]
        found += [("ssn", *m.span()) for m in SSN.finditer(text)]
    scored = []
    for kind, start, end in found:
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = min(1.0, FORM_SCORE[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near)))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            scored.append((kind, start, end, score))
    return scored


def joined(found: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in found)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Counts and spans of personal data in every text.

    `base_sha256` digests the spans of emails, IP addresses, cards and phone numbers;
    `spans` lists all kinds and `scores` their scores in the same order. NULL counts as an
    empty text, which has none. One row per input row; other columns are not read.
    """
    def report(key, text):
        found = spans(text)
        base = [s for s in found if s[0] in BASE_KINDS]
        yield (key, *(sum(s[0] == kind for s in base) for kind in BASE_KINDS),
               hashlib.sha256(joined(base).encode()).hexdigest(), joined(found),
               [s[3] for s in found])

    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return per_text(texts, report,
                    f"doc_id {id_type}, n_email long, n_ip long, n_card long, n_phone long, "
                    "base_sha256 string, spans string, scores array<double>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, folder, "documents"))
