"""Finds and masks personal data in texts.

Patterns propose spans, checksums (Luhn for cards, mod 97 for bank accounts) and
value ranges confirm them, and words nearby raise or lower each span's score.
E-mail addresses, IP addresses, card numbers and international phone numbers are
kept once confirmed. Bank accounts, national ids and local phone numbers are
reported besides them when their score reaches ``min_score``.

A null text counts as an empty one and has no spans. Positions are code points,
the end is exclusive.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from sessionflow.llm.common import map_batches, small_batches

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban", "national_id", "local_phone", "secret")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters in a bank account of each country.
IBAN_LENGTHS = {country: int(length) for length, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split())
    for country in countries.split(",")}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
#: A value given to something that is named like a secret.
SECRET_VALUE = re.compile(r"(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)[\w-]{0,30}[\"']?"
                          r"[ \t]{0,3}[:=][ \t]{0,3}[\"']?([\w+/=.~!@#$%^&*-]{8,})")
#: Keys that show by their form what they are: cloud and source-code access keys, signed web tokens, private keys.
SECRET_KEY = re.compile(r"(?<!\w)(?:A[KS]IA[0-9A-Z]{16}|gh[oprsu]_\w{36,}|xox[abeprs]-[\w-]{10,}|AIza[\w-]{35}|sk-[\w-]{20,}"
                        r"|eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]+)(?!\w)|-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]*(?:-----END [A-Z ]*-----)?")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Score of a confirmed span before its context is read.
START_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8,
               "iban": 0.8, "national_id": 0.3, "local_phone": 0.3, "secret": 0.9}
#: Words that speak for a kind when they stand near a span.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer"),
    "national_id": ("ssn", "social security", "insurance number", "national id"),
    "local_phone": ("phone", "call", "tel", "mobile", "fax"),
    "secret": ("secret", "key", "token", "login"),
}
#: Words that speak against any personal meaning of a number.
AGAINST = ("version", "isbn", "build", "release")
NEAR = 40
#: So much text is masked at once, as its old and new texts are held side by side.
SLICE_BYTES = 1 << 20


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Walks from one ``@`` to the next, so long runs of name characters cost linear time."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        name = text[floor:at]
        name_length = len(name) - len(name.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if name_length else None
        if domain:
            found.append((at - name_length, domain.end()))
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)
    return found


def ips(text: str) -> list[tuple[int, int]]:
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    return [m.span() for m in IP.finditer(text) if all(map(small, m[0].split(".")))]


def numbers(text: str, pattern: re.Pattern, least: int, most: int, confirm=None) -> list[tuple[int, int]]:
    found = []
    for m in pattern.finditer(text):
        if m.end() - m.start() >= least:
            digits = NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (confirm is None or confirm(digits)):
                found.append(m.span())
    return found


def accounts(text: str) -> list[tuple[int, int]]:
    """Bank accounts, cut to their country's length where the pattern also took words that follow."""
    found, m = [], IBAN.search(text)
    while m:
        end = m.start()
        for _ in range(IBAN_LENGTHS.get(m[0][:2], 0)):
            end += 1 + (text[end:end + 1] == " ")
        cut = m.start() < end < m.end() and not text[end].isalnum()
        end = next((e for e in ([end] if cut else []) + [m.end()] if mod97(text[m.start():e].replace(" ", ""))), None)
        if end:
            found.append((m.start(), end))
        m = IBAN.search(text, end or m.start() + 1)
    return found


def score(kind: str, text: str, start: int, end: int) -> float:
    """The kind's starting score, raised or lowered by the words around the span."""
    around = f"{text[max(0, start - NEAR):start]} {text[end:end + NEAR]}".lower()
    value = START_SCORE[kind]
    value += 0.4 * any(re.search(rf"\b{word}", around) for word in CONTEXT[kind])
    value -= 0.3 * any(word in around for word in AGAINST)
    return round(min(1.0, max(0.0, value)), 3)


def secrets(text: str) -> list[tuple[int, int]]:
    """Keys of a known form, and values with letters and digits under a telling name."""
    found = [m.span() for m in SECRET_KEY.finditer(text)]
    for m in SECRET_VALUE.finditer(text):
        value = m[1]
        if any(c.isdigit() for c in value) and any(c.isalpha() for c in value):
            found.append(m.span(1))
    return sorted(found)


def spans_of(text: str | None, min_score: float = 0.5) -> list[tuple[str, int, int, float]]:
    """All spans of one text as (kind, start, end, score), by kind, then start."""
    if not text:
        return []
    found = {
        "email": emails(text),
        "ip": ips(text),
        "card": numbers(text, CARD, 16, 19, luhn),
        "phone": numbers(text, PHONE, 8, 15),
    }
    spans = [(kind, a, b, score(kind, text, a, b)) for kind in BASE_KINDS for a, b in found[kind]]
    taken = [(a, b) for _, a, b, _ in spans]
    found = {
        "iban": accounts(text),
        "national_id": [m.span() for m in NATIONAL_ID.finditer(text)],
        "local_phone": [m.span() for m in LOCAL_PHONE.finditer(text)],
        "secret": secrets(text),
    }
    for kind in EXTRA_KINDS:
        for a, b in found[kind]:
            value = score(kind, text, a, b)
            if value >= min_score and not any(a < y and x < b for x, y in taken):
                spans.append((kind, a, b, value))
                taken.append((a, b))
    return spans


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_score: float = 0.5) -> DataFrame:
    """One row per document: its id as ``doc_id`` and ``spans``, an array of (kind, start, end, score).

    Other columns of ``docs`` are not read. Rows with a null id or a repeated id
    are kept as they are; an empty table gives an empty result.
    """
    def work(batch: pa.RecordBatch) -> dict:
        rows = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in spans_of(t, min_score)]
                for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "spans": rows}

    return map_batches(docs.select(id_col, text_col), work,
                       "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")


def masked(text: str | None, min_score: float = 0.5) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    parts, at = [], 0
    for kind, a, b, _ in sorted(spans_of(text, min_score), key=lambda s: (s[1], -s[2])):
        if a >= at:
            parts += [text[at:a], f"<{kind.upper()}>"]
        at = max(at, b)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` masked; all other columns pass unchanged."""
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in (part for whole in batches for part in small_batches(whole, SLICE_BYTES)):
            texts = [masked(t, min_score) for t in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, type=columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
