"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Everything is a column expression over one row, so a long text costs time in
proportion to its length and no rows move between tasks.

Edge cases: a null text is treated as empty and has no spans. Rows are judged
one by one, so repeated rows give repeated results. Positions are code points
counted from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Patterns by kind, in the order in which spans are listed. Possessive repeats keep matching linear and
# free of recursion on very long runs; the look-behinds allow a match to begin only where a run begins.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# A text without this character cannot hold the kind, which saves the pattern search.
REQUIRED_CHARACTER = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}
# Words that make a kind likelier when they stand shortly before the span.
CONTEXT_WORDS = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": "ip|address|host|server",
    "card": "card|visa|karte|carte|tarjeta|credit",
    "phone": "phone|tel|call|fax|mobile|telefon",
    "iban": "iban|account|konto|compte|cuenta",
    "ssn": "ssn|social security|taxpayer",
}
# Score of a confirmed match without context; context adds CONTEXT_GAIN. National numbers need the context.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4}
CONTEXT_GAIN = 0.2
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

_SPAN = "array<struct<start:int,stop:int,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` satisfy the Luhn checksum."""
    digits = F.reverse(_digits(value))

    def part(i):
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)

    parts = F.transform(F.sequence(F.lit(1), F.length(digits)), part)
    return F.aggregate(parts, F.lit(0), lambda a, x: a + x) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number satisfies the mod-97 checksum (letters count as 10 to 35)."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest, i):
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return passes_mod97(value)
    return F.lit(True)


def _located(text: Column, pattern: str) -> Column:
    """All matches with their positions: the pieces between matches give the offsets."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(state, piece):
        gap, value = piece["gap"], piece["value"]
        start = state["position"] + F.length(gap)
        span = F.struct(start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value"),
                        F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))
        return F.struct((start + F.coalesce(F.length(value), F.lit(0))).alias("position"),
                        F.when(value.isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
                        .alias("spans"))

    begin = F.struct(F.lit(0).alias("position"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(pieces, begin, add, lambda state: state["spans"])


def _spans_of(kind: str, text: Column) -> Column:
    """The confirmed spans of one kind with their scores."""
    present = text.rlike(PATTERNS[kind])
    if kind in REQUIRED_CHARACTER:
        present = text.contains(REQUIRED_CHARACTER[kind]) & present
    found = F.when(present, _located(text, PATTERNS[kind])).otherwise(F.array().cast(_SPAN))

    def scored(span):
        near = F.lower(span["before"]).rlike(rf"\b(?:{CONTEXT_WORDS[kind]})")
        score = F.lit(BASE_SCORE[kind]) + F.when(near, CONTEXT_GAIN).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"),
                        span["value"].alias("value"), F.least(score, F.lit(1.0)).alias("score"))

    return F.transform(F.filter(found, lambda span: _confirmed(kind, span["value"])), scored)


def personal_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Array of (kind, start, stop, value, score), ordered by kind as in ``PATTERNS`` and then by start."""
    return F.concat(*[F.filter(_spans_of(kind, text), lambda span: span["score"] >= min_score) for kind in PATTERNS])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(kinds))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, the spans found, counts of the main kinds and a digest of their places."""
    found = documents.select("doc_id", personal_spans(F.coalesce("text", F.lit(""))).alias("found"))
    main = ["email", "ip", "card", "phone"]
    counts = [F.size(_of_kinds([k])).cast("long").alias(f"n_{k}") for k in main]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kinds(main)), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), "found")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same documents with every span replaced by its kind in brackets, as in ``[EMAIL]``.

    Overlapping spans become one replacement named after the first. ``n_chars``,
    if there, follows the new text; null texts stay null; other columns are untouched.
    """
    text = F.col("row.text")
    rows = documents.select(F.struct("*").alias("row"))
    rows = rows.select("row", F.array_sort(F.transform(
        personal_spans(text), lambda s: F.struct(s["start"], s["stop"], s["kind"]))).alias("spans"))

    def join(state, span):
        apart = span["start"] >= state["stop"]
        piece = F.struct(state["stop"].alias("after"), span["start"].alias("start"), span["kind"].alias("kind"))
        return F.struct(F.greatest(state["stop"], span["stop"]).alias("stop"),
                        F.when(apart, F.concat(state["cuts"], F.array(piece))).otherwise(state["cuts"]).alias("cuts"))

    begin = F.struct(F.lit(0).alias("stop"),
                     F.array().cast("array<struct<after:int,start:int,kind:string>>").alias("cuts"))
    rows = rows.select("row", F.when(F.size("spans") > 0, F.aggregate("spans", begin, join)).alias("plan"))
    kept = F.transform("plan.cuts", lambda c: F.concat(
        F.substring(text, c["after"] + 1, c["start"] - c["after"]), F.lit("["), F.upper(c["kind"]), F.lit("]")))
    masked = F.when(F.col("plan").isNull(), text).otherwise(
        F.concat(F.array_join(kept, ""), F.substring(text, F.col("plan.stop") + 1, F.length(text))))
    rows = rows.select("row", masked.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet")).drop("found")
