"""Finding personal data in whole texts.

Regular expressions propose spans, checksums and range checks confirm them, and context
words shortly before a span raise its score. Emails, IP addresses, payment cards and phone
numbers that pass their checks are always reported; weaker kinds (bank accounts, national
identity numbers) only when their score reaches ``min_score``.

Positions are code points, end exclusive. Patterns are written so that a text of any length
takes time in proportion to its length.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from .rows import keyed_texts, map_texts

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
#: No identity number has a part of zeros only, or begins with 666 or 9.
NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Characters of a bank account number by country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
        32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: The rest of an account number after its first four characters; in a country without a known size, as long as it gets.
IBAN_REST = {size: re.compile(rf"(?:\x20?[A-Z0-9]){{{size - 4}}}(?![A-Za-z0-9])") for size in {*IBAN_SIZES.values()}}
IBAN_REST[None] = re.compile(r"(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

#: Score of a confirmed span without context, and the words that raise it.
KINDS = {
    "email": (0.9, ("mail", "email", "contact", "write")),
    "ip": (0.7, ("ip", "address", "host", "server")),
    "card": (0.9, ("card", "visa", "mastercard", "credit", "payment")),
    "phone": (0.8, ("phone", "telephone", "tel", "call", "mobile", "fax")),
    "iban": (0.8, ("iban", "account", "bank", "konto", "compte", "cuenta")),
    "national_id": (0.3, ("ssn", "social security", "identity", "tax")),
}
ALWAYS = ("email", "ip", "card", "phone")
CONTEXT_CHARS, CONTEXT_GAIN = 40, 0.3
#: Whole words, in the singular or plural.
CONTEXT = {kind: re.compile(rf"\b(?:{'|'.join(words)})(?:e?s)?\b", re.IGNORECASE) for kind, (_, words) in KINDS.items()}


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum of payment cards."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number passes its mod-97 checksum."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[int, int]]:
    """Each domain with the characters of a local part before it, as far as the previous email's end."""
    found, free = [], 0
    for match in EMAIL_DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            found.append((start, match.end()))
            free = match.end()
    return found


def _accounts(text: str) -> list[tuple[int, int]]:
    """Bank accounts, each as long as its country has them, so that capitals or digits may follow after a space."""
    found, free = [], 0
    for match in IBAN_START.finditer(text):
        rest = IBAN_REST[IBAN_SIZES.get(match[0][:2])].match(text, match.end()) if match.start() >= free else None
        if rest and mod97((match[0] + rest[0]).replace(" ", "")):
            found.append((match.start(), rest.end()))
            free = rest.end()
    return found


def _proposed(text: str):
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()
    yield from (("iban", *span) for span in _accounts(text))
    for match in NATIONAL_ID.finditer(text):
        yield "national_id", *match.span()


def pii_spans(text: str, min_score: float = 0.5) -> list[dict]:
    """Spans of personal data as ``kind``, ``start``, ``end``, ``score``, by kind as in ``KINDS``, then start."""
    spans = []
    for kind, start, end in _proposed(text):
        score, _ = KINDS[kind]
        if CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
            score = min(1.0, score + CONTEXT_GAIN)
        if kind in ALWAYS or score >= min_score:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """One row per document: ``id`` and its ``spans``, an array of (kind, start, end, score)."""
    columns = "spans array<struct<kind: string, start: int, end: int, score: double>>"
    return map_texts(keyed_texts(docs, id_col, text_col), lambda text: (pii_spans(text, min_score),), columns)
