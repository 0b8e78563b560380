"""Find personal data and secrets in whole texts.

Regular expressions propose spans, checksums (Luhn for payment cards, mod 97 for
bank accounts), range checks and the mix of characters confirm them, and context
words nearby move each span's score.  Kinds may overlap.  Offsets count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import configure, read_table

#: Reported whatever their score, in this order.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Reported only when checksum and context lift the score to ``MIN_SCORE``.
EXTRA_KINDS = ("iban", "national_id", "private_key", "access_key", "secret")
MIN_SCORE = 0.6
CONTEXT_CHARS = 48

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried once from its start, so long digit runs stay linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
PEM_MARK = re.compile(r"-----(BEGIN|END) [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
#: Keys that services issue with a fixed beginning and length, and signed web tokens.
ACCESS_KEY = re.compile(
    r"(?<![A-Za-z0-9_-])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35}"
    r"|[rs]k_live_[A-Za-z0-9]{24,}+|eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+)(?![A-Za-z0-9_-])")
#: A value given to something named like a secret.
SECRET = re.compile(r"(?:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access)[ _-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"'<>,;]{8,}+)", re.I)
#: Placeholders such as "xxxxxxxx1" have fewer different characters.
MIN_VARIETY = 6

#: Score before context, and the words that raise it.
KINDS = {
    "email": (0.9, re.compile(r"mail|contact|kontakt|correo|courriel", re.I)),
    "ip": (0.5, re.compile(r"\bip\b|address|server|host|login", re.I)),
    "card": (0.7, re.compile(r"card|visa|master|credit|payment|karte|carte|tarjeta", re.I)),
    "phone": (0.6, re.compile(r"phone|tel|call|mobile|cell|fax|handy|móvil", re.I)),
    "iban": (0.7, re.compile(r"iban|bank|account|konto|compte|cuenta", re.I)),
    "national_id": (0.4, re.compile(r"ssn|social security|national id|identity", re.I)),
    "private_key": (0.9, re.compile(r"ssh|pgp|private|secret", re.I)),
    "access_key": (0.8, re.compile(r"key|token|secret|auth", re.I)),
    "secret": (0.4, re.compile(r"passw|passphrase|pwd|secret|token|key", re.I)),
}

SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others (payment cards)."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        if i % 2:
            d = d * 2 - 9 if d > 4 else d * 2
        total += d
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number leaves remainder 1."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The longest run of local characters before each ``@`` that a domain follows."""
    last, at = 0, text.find("@")
    while at >= 0:
        head = text[last:at]
        start = at - (len(head) - len(head.rstrip(LOCAL_CHARS)))
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield start, m.end()
        last = m.end() if m else at + 1
        at = text.find("@", last)


def _private_keys(text: str) -> Iterator[tuple[int, int]]:
    """From each opening mark to its closing one, or the opening mark alone if another follows or none."""
    begun = None
    for m in PEM_MARK.finditer(text):
        if begun:
            yield begun.start(), m.end() if m[1] == "END" else begun.end()
        begun = m if m[1] == "BEGIN" else None
    if begun:
        yield begun.span()


def _looks_random(value: str) -> bool:
    """Whether a value mixes letters with digits and has enough different characters, unlike plain words."""
    return len(set(value)) >= MIN_VARIETY and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for m in IBAN.finditer(text):
        if 15 <= len(a := m[0].replace(" ", "")) <= 34 and mod97(a):
            yield "iban", m.start(), m.end()
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()
    if "-----" in text:
        for start, end in _private_keys(text):
            yield "private_key", start, end
    for m in ACCESS_KEY.finditer(text):
        yield "access_key", m.start(), m.end()
    for m in SECRET.finditer(text):
        if _looks_random(m[1]):
            yield "secret", m.start(1), m.end(1)


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind, then start.  A null text has no spans."""
    found = []
    for kind, start, end in _proposals(text or ""):
        score, words = KINDS[kind]
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = min(1.0, score + 0.3) if words.search(near) else score
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append((kind, start, end, score))
    return found


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets.  Where spans
    overlap, they are replaced together by the kind of the first.  Null stays null."""
    if not text:
        return text
    out, last = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e, _ in find_spans(text)):
        if start >= last:
            out += [text[last:start], f"<{kind.upper()}>"]
        last = max(last, -end)
    return "".join([*out, text[last:]])


def spans_of(text: Column) -> Column:
    """The spans of a text column."""

    @F.pandas_udf(SPAN_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)])

    return find(text)


def redacted(text: Column) -> Column:
    """A text column without personal data."""
    return F.pandas_udf(lambda texts: texts.map(redact), "string")(text)


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with an array column of personal-data spans.

    Null and empty texts get an empty array; repeated rows are each kept.  A column
    already named ``spans_col`` is replaced.
    """
    return docs.withColumn(spans_col, spans_of(F.col(text_col)))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts by kind, all spans as text, their number and the best score."""
    configure(spark)
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def as_text(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"),
        *map(count, EXTRA_KINDS),
        F.size("spans").cast("long").alias("n_spans"), F.array_max(F.transform("spans", lambda s: s["score"])).alias("best_score"),
    )
