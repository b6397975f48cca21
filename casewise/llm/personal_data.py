"""Finding and masking personal data in text.

Regular expressions propose spans; checks on the digits (part ranges, lengths,
the Luhn sum, the mod-97 remainder) confirm them; words shortly before a span
raise its score. Everything is built from Spark column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.text import whole_text
from casewise.sources.tables import read_table


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` must not backtrack over long runs, hence the possessive
    quantifiers and the look-behinds that let a match start only where a run
    starts. ``needs`` is a cheap pattern without which ``pattern`` cannot match.
    A span scores ``base``, plus 0.3 if one of the ``context`` words stands
    within 40 characters before it; it counts from a score of 0.5.
    """

    name: str
    pattern: str
    needs: str
    base: float
    context: str


# Characters of an account number by the country that starts it, the usual blanks not counted.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in ACCOUNT_LENGTHS.items())

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.7, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.5, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", 0.6, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.5, "phone|tel|call|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}", 0.6, "iban|account|konto|bank"),
    # Nine digits prove little by themselves: these count only next to a context word.
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]",
         0.3, "ssn|social security|national id"),
)
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.5

# Put around every match; texts that hold this character have it replaced before matching.
MARK = "\x01"
_IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"


def luhn_valid(digits: Column) -> Column:
    """True if the Luhn sum of a text of digits is a multiple of ten."""
    size = F.char_length(digits)

    def weighted(i: Column) -> Column:
        digit = F.substring(digits, size - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.sequence(F.lit(0), size - 1), weighted), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """True if an account number in capitals and digits leaves remainder 1 by the IBAN rule."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, "(?!^)(?!$)"), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    if kind == "iban":
        return mod97_valid(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _running_ends(lengths: Column, block: int = 512) -> Column:
    """Running totals of an array of integers.

    Appending to an array copies it, so totals are built in blocks and then
    shifted by the totals of the blocks before.
    """
    append = lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    none = F.array(F.lit(0))
    blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(block)),
                         lambda i: F.aggregate(F.slice(lengths, i, F.lit(block)), none, append))
    shifts = lambda b: F.aggregate(F.transform(b, lambda x: F.element_at(x, -1)), none, append)
    joined = F.transform(F.array(blocks), lambda b: F.flatten(F.zip_with(
        b, F.slice(shifts(b), F.lit(1), F.size(b)),
        lambda one, shift: F.transform(F.slice(one, F.lit(2), F.size(one)), lambda x: x + shift))))
    return F.element_at(joined, 1)


def _proposed(text: Column, kind: Kind) -> Column:
    """The text cut at its matches: every second piece, from the second on, is a match."""
    marked = F.regexp_replace(text, f"(?:{kind.pattern})", f"{MARK}$0{MARK}")
    return F.when(text.rlike(kind.needs), F.split(marked, MARK, -1)).otherwise(F.array(text))


def _spans(pieces: Column, kind: Kind) -> Column:
    """Confirmed spans among the pieces: (kind, start, end, score), offsets in code points."""
    width = F.lit(CONTEXT_CHARS)

    def span(ends: Column, tails: Column, i: Column) -> Column:
        # A match has two characters at least, so this many pieces hold the whole context.
        joined = F.array_join(F.slice(tails, F.greatest(i - width, F.lit(1)), F.least(i - 1, width)), "")
        last = F.element_at(tails, i - 1)
        near = F.lower(F.right(F.when(F.char_length(last) < width, joined).otherwise(last), width))
        score = F.when(near.rlike(rf"\b(?:{kind.context})"), kind.base + CONTEXT_GAIN).otherwise(kind.base)
        return F.struct(F.lit(kind.name).alias("kind"), F.element_at(ends, i - 1).alias("start"),
                        F.element_at(ends, i).alias("end"), score.alias("score"))

    places = F.filter(F.sequence(F.lit(2), F.size(pieces), F.lit(2)),
                      lambda i: _confirmed(kind.name, F.element_at(pieces, i)))
    ends = _running_ends(F.transform(pieces, F.char_length))
    tails = F.transform(pieces, lambda p: F.right(p, width))
    found = F.flatten(F.transform(F.array(F.struct(ends.alias("ends"), tails.alias("tails"))),
                                  lambda e: F.transform(places, lambda i: span(e["ends"], e["tails"], i))))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(F.size(pieces) > 1, F.filter(found, lambda s: s["score"] >= LEAST_SCORE)).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Personal data in every text.

    Returns ``doc`` (all input columns, as a struct) and ``spans``: an array of
    (``kind``, ``start``, ``end``, ``score``), in the order of :data:`KINDS`,
    then by start. Offsets are code points, the end is exclusive. Within a kind,
    matches are leftmost and do not overlap; spans of different kinds may. A
    null or empty text has no spans. Repeated rows are treated alike.
    """
    plain = F.translate(whole_text(text), MARK, "\x02")
    out = docs.select(F.struct("*").alias("doc"), plain.alias("text"))
    out = out.select("doc", *[_proposed(F.col("text"), k).alias(k.name) for k in KINDS])
    return out.select("doc", F.concat(*[_spans(F.col(k.name), k) for k in KINDS]).alias("spans"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with each span replaced by its kind in angle brackets.

    Spans that overlap become one, named after the first. Texts without personal
    data, nulls included, stay as they are.
    """
    found = find_personal_data(docs, text).withColumn("text", F.col("doc").getField(text))
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def merge(acc: Column, s: Column) -> Column:
        written = F.substring(F.col("text"), acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["start"] < acc["at"],
                      F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts"))) \
            .otherwise(F.struct(s["end"].alias("at"),
                                F.concat(acc["parts"], F.array(written, F.concat(F.lit("<"), s["kind"], F.lit(">"))))
                                .alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(by_start, start, merge, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substr(F.col("text"), acc["at"] + 1)))
    new = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return found.select(F.col("doc").withField(text, new).alias("doc")).select("doc.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, all spans, and a digest of the four basic kinds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    basic = [k.name for k in KINDS[:4]]
    found = find_personal_data(docs)
    of_kind = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in basic]
    return found.select("doc.doc_id", *counts,
                        F.sha2(_listed(of_kind(*basic)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
