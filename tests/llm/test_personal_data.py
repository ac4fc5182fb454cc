import hashlib
import random
import re

from cohortlab.llm.personal_data import passes_luhn, personal_data, redact

PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def holds(kind, value):
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def expected(text):
    spans = [
        (m.start(), k, m.end(), kind)
        for k, (kind, pattern) in enumerate(PATTERNS.items())
        for m in pattern.finditer(text or "")
        if holds(kind, m[0])
    ]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans)]


def check(docs):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    rows = personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(texts[r.doc_id])
        got = [s for s in r.spans.split(",") if s.split(":")[0] in PATTERNS]
        assert got == want, (texts[r.doc_id], got, want)
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in PATTERNS]


def test_documents_match_patterns(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))


def test_random_strings_match_patterns(spark):
    """Made-up strings over the characters that the parsers care about."""
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab@@..+-- 0123456789() é", k=rng.randint(0, 60))) for _ in range(4000)]
    texts += ["9" * 20_000, "1." * 9000, "+1" + " " * 9000, "a" * 9000 + "@", "a@b" * 3000, "4111 1111 1111 1111", None, ""]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    check(spark.createDataFrame(rows, "doc_id long, text string, spans string"))


def test_redaction_and_announced_identifiers(spark):
    """The values are made up; the IBAN is the published example of its format."""
    texts = [
        "Write to ann@mail.example.com or see https://example.com/a?b=1.",
        "IBAN: GB82 WEST 1234 5698 7654 32, account number 12345678",
        'token = "0123456789abcdef0123" stays',
        "no data",
        None,
    ]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, n_email long, text string")
    assert [r.text for r in redact(docs).orderBy("doc_id").collect()] == [
        "Write to [EMAIL] or see [URL].",
        "IBAN: [ACCOUNT], account number [ACCOUNT]",
        'token = "[SECRET]" stays',
        "no data",
        None,
    ]
