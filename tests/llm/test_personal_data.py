import hashlib
import re

from gridcast.llm.personal_data import find_personal_data, mask_personal_data

# Plain patterns, applied one match after the other.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected_base(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "")
            if accepted(k, m[0])]


# Invented for the test: addresses, numbers and accounts that belong to nobody.
TEXTS = [
    None, "", "no data here 12 34.5", "x@y.z.w_foo@bar.example, a@b",
    "größe é 😀 mail jo.doe+1@mail.example.com at 10.0.0.256 or 10.0.0.255.1.2.3.4",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112; 1 4111111111111111 and 41111111111111111111111",
    "+1 (988) 555-2485 ++49 30 1234567 +1 2 3 +123456789012345678",
    "iban DE89 3704 0044 0532 0130 00 but not DE88370400440532013000",
    "ssn 078-05-1120, plain 078-05-1121", "1" * 30000, "a.b@" * 3000 + "c@d.e" * 300, "%" * 50000 + "@" + ".a" * 20000,
    "0000000000000000 " * 300,
]


def test_base_spans_equal_plain_patterns(spark):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, found string")
    for r in find_personal_data(df).collect():
        base = expected_base(TEXTS[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), r.doc_id
        assert set(base) <= set(r.spans.split(",")) or not base
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in PLAIN]


def test_checksums_and_context_decide_further_kinds(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS[7:9])), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.found] for r in find_personal_data(df).collect()}
    assert found[0] == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert found[1] == [("ssn", "078-05-1120")]


def test_masking_replaces_spans_only(spark):
    rows = [(1, "é ask jo@mail.example or +1 988 555 2485.", 41, "a"), (2, None, None, "b"), (3, "clean", 5, None),
            (3, "clean", 5, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, plan string")
    got = sorted(map(tuple, mask_personal_data(df).collect()), key=str)
    assert got == sorted([(1, "é ask [EMAIL] or [PHONE].", 25, "a"), *rows[1:]], key=str)
    assert mask_personal_data(df.limit(0)).columns == df.columns
