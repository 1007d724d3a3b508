"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Spans are counted in code points, with the end outside.  Only built-in column
functions are used.  The patterns carry look-behinds and possessive quantifiers
that keep them linear on long runs of digits or letters without changing what
they find.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
CONTEXT_CHARS = 40
THRESHOLD = 0.5

#: Characters of an international bank account number, by country.
IBAN_LENGTHS = """
AD 24  AE 23  AL 28  AT 20  AZ 28  BA 20  BE 16  BG 22  BH 22  BR 29  BY 28  CH 21  CR 22  CY 28  CZ 24  DE 22
DK 18  DO 28  EE 20  EG 29  ES 24  FI 18  FO 18  FR 27  GB 22  GE 22  GI 23  GL 18  GR 27  GT 28  HR 21  HU 28
IE 22  IL 23  IQ 23  IS 26  IT 27  JO 30  KW 30  KZ 20  LB 28  LC 32  LI 21  LT 20  LU 20  LV 21  LY 25  MC 27
MD 24  ME 22  MK 19  MR 27  MT 31  MU 30  NL 18  NO 15  PK 24  PL 28  PS 29  PT 25  QA 29  RO 24  RS 22  SA 24
SC 31  SE 24  SI 19  SK 24  SM 27  ST 25  SV 28  TL 23  TN 24  TR 26  UA 29  VA 22  VG 24  XK 20
""".split()


def _iban_pattern() -> str:
    """Account numbers of each country's length, in one piece or in groups of four."""
    countries = {}
    for country, length in zip(IBAN_LENGTHS[::2], IBAN_LENGTHS[1::2]):
        countries.setdefault(int(length), []).append(country)
    numbers = []
    for length, names in countries.items():
        groups, rest = divmod(length - 4, 4)
        tail = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        numbers.append(f"(?:{'|'.join(names)})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    return f"(?<![A-Za-z0-9])(?:{'|'.join(numbers)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its score without context, and words that raise the score."""

    name: str
    pattern: str
    score: float
    context: str
    needs: str = ""


KINDS = [
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.8,
         r"\b(?:e-?mail|contact|write|mailto)\b", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, r"\b(?:ip|address|server|host)\b", "."),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){11,18}+(?![ -]?[0-9])", 0.7,
         r"\b(?:card|visa|mastercard|credit|payment)\b"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, r"\b(?:phone|tel|call|mobile|fax)\b", "+"),
    Kind("iban", _iban_pattern(), 0.7, r"\b(?:iban|bank|account|transfer)\b"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\b(?:ssn|social security|tax id)\b", "-"),
]


def running_total(values: Column) -> Column:
    """Inclusive prefix sums of an array, by doubling steps: n log n work even for many thousands of items."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(steps, values, lambda acc, d: F.transform(
        acc, lambda x, i: x + F.coalesce(F.get(acc, (i - F.pow(F.lit(2), d)).cast("int")), F.lit(0))))


def _mod97(found: Column) -> Column:
    """Remainder of an account number by 97, its first four characters moved to the end and letters read as 10 to 35."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")

    def add(acc: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (acc * 100 + code - 55) % 97).when(code >= 48, (acc * 10 + code - 48) % 97).otherwise(acc)

    return F.aggregate(moved, F.lit(0), add)


def _confirmed(kind: Kind, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind.name == "ip":
        return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind.name == "card":
        return F.call_function("luhn_check", digits)
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    if kind.name == "iban":
        return _mod97(found) == 1
    return F.lit(True)


def _spans(kind: Kind, order: int, text: Column) -> Column:
    """Array of confirmed spans of one kind; the text between the matches tells where they start."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), 0)

    def placed(hits: Column) -> Column:
        between = F.transform(F.split(text, kind.pattern, -1), lambda gap: F.char_length(gap))
        ends = F.transform(F.array(between), lambda gaps: running_total(
            F.transform(hits, lambda hit, i: F.char_length(hit) + F.get(gaps, i))))[0]
        spans = F.zip_with(hits, ends, lambda hit, end: F.struct(
            (end - F.char_length(hit)).alias("start"), F.lit(order).alias("rank"), F.lit(kind.name).alias("kind"),
            end.alias("end"), hit.alias("value")))
        spans = F.filter(spans, lambda s: _confirmed(kind, s["value"]))
        return F.transform(spans, lambda s: F.struct(
            s["start"], s["rank"], s["kind"], s["end"], _score(kind, text, s).alias("score")))

    empty = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,score:double>>)")
    spans = F.transform(F.array(found), lambda hits: F.when(F.size(hits) > 0, placed(hits)).otherwise(empty))[0]
    return F.when(text.contains(kind.needs), spans).otherwise(empty) if kind.needs else spans


def _score(kind: Kind, text: Column, span: Column) -> Column:
    """The kind's own score, raised by 0.3 where a word of its context stands within 40 characters."""
    first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    near = F.substring(text, first + 1, span["end"] - first + CONTEXT_CHARS)
    return F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), 0.3).otherwise(0.0)


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``, the spans found in each text by start and kind: start, rank of the kind, kind, end, score.

    Kinds: email; ip (four parts up to 255); card (12 to 19 digits that pass the
    Luhn test); phone (9 to 15 digits after a plus sign); iban (its country's length, mod-97 test); ssn,
    which counts only near a word that speaks of one.  A null or empty text has
    no spans.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"_{k.name}": _spans(k, i, body) for i, k in enumerate(KINDS)})
    every = F.sort_array(F.concat(*[F.col(f"_{k.name}") for k in KINDS]))
    return found.withColumn("pii", F.filter(every, lambda s: s["score"] >= THRESHOLD)).drop(*[f"_{k.name}" for k in KINDS])


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def pii_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per kind, a digest of the basic kinds' spans, and all spans, for every document."""
    basic = [k.name for k in KINDS[:4]]
    found = with_spans(docs.select(key, text), text)
    kinds = F.col("pii")["kind"]
    return found.select(
        key, *[(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in basic],
        F.sha2(joined(F.filter("pii", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        joined(F.col("pii")).alias("spans"))
