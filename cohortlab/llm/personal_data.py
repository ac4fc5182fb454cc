"""Personal data in text, found by expanding anchors.

One pass of an Aho-Corasick automaton finds at-signs, plus signs, digits, URL schemes and words that
announce an identifier. Around each anchor a small parser takes the longest form its kind allows and
validates it. Text without anchors is never parsed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "url", "account", "secret")
BASE_KINDS = KINDS[:4]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"[^\s<>\"'|]+")
ACCOUNT = re.compile(r"(?: (?:number|no\.?|nr\.?))?[ :#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")
SECRET = re.compile(r" ?[:=] ?[\"']?([A-Za-z0-9_+/=-]{16,})")

SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta")
SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey")


def _automaton() -> ahocorasick.Automaton:
    anchors = {"@": "email", "+": "phone"} | dict.fromkeys("0123456789", "digit") | dict.fromkeys(SCHEMES, "url")
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        anchors |= {form: kind for cue in cues for form in (cue, cue.capitalize(), cue.upper())}
    automaton = ahocorasick.Automaton()
    for anchor, kind in anchors.items():
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid_iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of all personal data, in order; offsets count characters."""
    found: list[tuple[int, int, int]] = []
    past = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int) -> None:
        found.append((start, KINDS.index(kind), end))

    for last, (kind, length) in automaton.iter(text):
        start = last + 1 - length
        if kind == "digit":
            if start >= past["ip"]:
                match = ADDRESS.match(text, start)
                past["ip"] = match.end() if match else DIGITS.match(text, start).end()
                if match and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.groups()):
                    add("ip", start, match.end())
            if start >= past["card"] and (match := CARD.match(text, start)):
                past["card"] = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    add("card", start, match.end())
        elif start < past[kind]:
            continue
        elif kind == "email":
            begin = start
            while begin > past["email"] and text[begin - 1] in LOCAL:
                begin -= 1
            if begin < start and (match := DOMAIN.match(text, start + 1)):
                past["email"] = match.end()
                add("email", begin, match.end())
        elif kind == "phone":
            if match := PHONE.match(text, start):
                past["phone"] = match.end()
                if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                    add("phone", start, match.end())
        elif kind == "url":
            if match := URL_REST.match(text, last + 1):
                past["url"] = match.end()
                if rest := match[0].rstrip(".,;:!?)]}"):
                    add("url", start, last + 1 + len(rest))
        elif match := (ACCOUNT if kind == "account" else SECRET).match(text, last + 1):
            if kind == "secret" or match[1][0].isdigit() or valid_iban(match[1]):
                past[kind] = match.end(1)
                add(kind, *match.span(1))
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per document.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans. spans lists kind:start:end
    in characters (end exclusive), comma-joined by start; base_sha256 is the SHA-256 of the same list
    of emails, IP addresses, card and phone numbers alone. Null and empty texts hold nothing. Each row
    is judged by itself; columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            counts: dict[str, list[int]] = {kind: [] for kind in BASE_KINDS}
            digests, joined = [], []
            for text in batch.column("text"):
                spans = find_spans(text.as_py() or "", automaton)
                base = [s for s in spans if s[1] < len(BASE_KINDS)]
                for k, kind in enumerate(BASE_KINDS):
                    counts[kind].append(sum(s[1] == k for s in base))
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                joined.append(_joined(spans))
            columns = {f"n_{kind}": pa.array(counts[kind], pa.int64()) for kind in BASE_KINDS}
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), **columns, "base_sha256": pa.array(digests, pa.string()), "spans": pa.array(joined, pa.string())}
            )

    return docs.select("doc_id", "text").mapInArrow(
        run,
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    )


def redact_text(text: str, automaton: ahocorasick.Automaton) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for start, kind, end in find_spans(text, automaton):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, personal data in ``text`` replaced by the name of its kind; null stays null."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            column = batch.column(place)
            texts = [None if t is None else redact_text(t, automaton) for t in column.to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, column.type))

    return docs.mapInArrow(run, T.StructType(docs.schema.fields))
