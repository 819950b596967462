"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Numbers and dates that pass their own validation (check digit, octet range,
calendar) are permuted within their format by a keyed Feistel network, so a
card number becomes another valid card number and a date another date.  Equal
values get equal pseudonyms in every document, which keeps records linked.
Mail addresses and secret tokens have no numeric format; they get keyed text of
the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagemart.llm.tables import read_table

ROUNDS = 10
#: Dates are permuted within this many days (271 squared) up to the last one.
LAST_DATE, DAYS, DAYS_ROOT = "2099-12-31", 271 * 271, 271

#: Country codes have one to three digits; those of one or two are listed.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
#: Phone numbers without an area code in brackets, by length and prefix.
PHONE_FORMS = [
    r"(?:(?:\+|00)?1[ .-]?)?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3}[ -])\d{4}",
    rf"(?:\+|00(?=\d{{1,3}}[ ./-]))(?=(?:[ ./()-]{{0,2}}\d){{8}}){COUNTRY}(?:[ .-]?\(0\))?(?:[ ./-]?\(?\d\)?){{6,12}}",
    r"0[1-9](?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})",
    r"0\d{2,3}[ -]\d{3,4}[ -]\d{4}",
    r"0[1-9]\d{1,3}[ /-]\d{6,8}",
]
#: What may be personal data, by kind; validation follows where a kind has one.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "phone": r"(?<![\d(])(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|" + "|".join(rf"(?<!\d)(?<!\d[.,/-]){form}(?!\d)(?![.-]\d)" for form in PHONE_FORMS),
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "date": r"(?<![\d-])(?<!\d[./])(?:\d{4}(?:-\d{2}-\d{2}|/\d{1,2}/\d{1,2}|\.\d{1,2}\.\d{1,2})|\d{1,2}(?:-\d{1,2}-|/\d{1,2}/|\.\d{1,2}\.)\d{4})(?![\d-])(?![./]\d)",
    "token": r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """Sum of digits in which every second one, from the last but one on, counts double."""
    doubled = F.lit("0246813579")
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.substring(doubled, d.cast("int") + 1, F.lit(1)).cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d)


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tweak: Column) -> Column:
    """Keyed permutation of pairs (left < left_size, right < right_size), as a struct of two longs.

    In each round one half is shifted by a keyed hash of the other, which can
    be undone, so different pairs stay different.
    """
    def shift(other: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, number.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(state: Column, number: Column) -> Column:
        even = number % 2 == 0
        moved = shift(F.when(even, state.r).otherwise(state.l), number)
        return F.struct(F.when(even, (state.l + moved % left_size) % left_size).otherwise(state.l).alias("l"),
                        F.when(even, state.r).otherwise((state.r + moved % right_size) % right_size).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def refilled(shape: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones, leaving spaces, signs and brackets."""
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(shape, ""), state, lambda s, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(s.text, F.substring(digits, s.used + 1, F.lit(1))).alias("text"), (s.used + 1).alias("used"))).otherwise(
        F.struct(F.concat(s.text, c).alias("text"), s.used.alias("used"))), lambda s: s.text)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 18)."""
    size = F.length(digits)
    half = (size / 2).cast("int")
    power = lambda n: F.pow(F.lit(10), n).cast("long")
    new = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size), power(half), power(size - half), key, F.concat(F.lit(kind), size.cast("string")))
    return F.concat(F.lpad(new.l.cast("string"), half, F.lit("0")), F.lpad(new.r.cast("string"), size - half, F.lit("0")))


def pseudonym(value: Column, key: str) -> tuple[Column, Column]:
    """The kind of a found value, NULL if it is not valid, and what replaces it."""
    digits = digits_of(value)
    is_kind = lambda kind: value.rlike("^(?:" + PATTERNS[kind] + ")$")
    secret = lambda kind, size: F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lower(value)), size)
    as_written = lambda text: F.when(value == F.upper(value), F.upper(text)).otherwise(text)

    mail = as_written(F.concat(F.translate(F.substring(secret("email", 256), 1, 12), "0123456789", "ghijklmnop"), F.lit("@mail.example")))
    prefix = F.when(value.rlike(r"^(?:\+|00)"), F.regexp_extract(digits, f"^(?:00)?{COUNTRY}", 0)).when(digits.startswith("0"), F.lit("0")).otherwise(F.lit(""))
    local_size = F.least(F.lit(10), F.length(digits) - F.length(prefix))
    local = F.right(digits, local_size)
    phone = refilled(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - local_size), permuted_digits(local, key, "phone")))
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("int"))
    octet = lambda i: F.get(octets, F.lit(i))
    address = permuted(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), F.lit(65536), F.lit(65536), key, F.lit("ip"))
    ip = F.concat_ws(".", *((half / 256).cast("int").cast("string") if high else (half % 256).cast("string") for half in (address.l, address.r) for high in (True, False)))
    parts, sign = F.split(value, "[-/.]"), F.regexp_extract(value, "[-/.]", 0)
    part = lambda i: F.get(parts, F.lit(i))
    year_first = F.length(part(0)) == 4
    # 02/03/2024 is read as month first, 02.03.2024 and 02-03-2024 as day first, unless that month can't be
    month_first = F.when(sign == "/", part(0).try_cast("int") <= 12).otherwise(part(1).try_cast("int") > 12)
    in_order = lambda a, b: F.when(month_first, a).otherwise(b)
    two = lambda number: F.lpad(number, 2, "0")
    written = F.when(year_first, F.concat_ws("-", part(0), two(part(1)), two(part(2)))).otherwise(
        F.concat_ws("-", part(2), two(in_order(part(0), part(1))), two(in_order(part(1), part(0)))))
    before_last = F.datediff(F.lit(LAST_DATE).cast("date"), F.try_to_date(written, "yyyy-MM-dd"))
    day = permuted((before_last / DAYS_ROOT).cast("long"), before_last % DAYS_ROOT, F.lit(DAYS_ROOT), F.lit(DAYS_ROOT), key, F.lit("date"))
    moved = F.date_sub(F.lit(LAST_DATE).cast("date"), (day.l * DAYS_ROOT + day.r).cast("int"))
    short = value.rlike(r"(?<!\d)\d(?!\d)")
    number = lambda pattern: F.when(short, F.regexp_replace(F.date_format(moved, pattern), "^0", "")).otherwise(F.date_format(moved, pattern))
    year, month, of_month = F.date_format(moved, "yyyy"), number("MM"), number("dd")
    date = F.when(year_first, F.concat(year, sign, month, sign, of_month)).otherwise(
        F.concat(in_order(month, of_month), sign, in_order(of_month, month), sign, year))
    token = as_written(F.substring(secret("token", 256), F.lit(1), F.length(value)))
    payload = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = refilled(value, F.concat(payload, F.pmod(-luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string")))

    cases = [("email", is_kind("email"), mail), ("phone", is_kind("phone"), phone),
             ("ip", is_kind("ip") & F.forall(octets, lambda o: o <= 255), ip),
             ("date", is_kind("date") & before_last.between(0, DAYS - 1), date),
             ("token", is_kind("token"), token),
             ("card", is_kind("card") & (luhn_sum(digits) % 10 == 0) & ~digits.rlike(r"^(\d)\1*$"), card)]
    kind, new = F.lit(None).cast("string"), value
    for name, valid, replacement in reversed(cases):
        kind, new = F.when(valid, name).otherwise(kind), F.when(valid, replacement).otherwise(new)
    return kind, new


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in a text column.

    All rows and columns stay, repeated rows included, with ``text_col``
    rewritten and ``found`` added: an array of the kinds replaced, in text
    order.  NULL texts stay NULL; numbers that fail their validation are left
    as they are.
    """
    text = F.col(text_col)
    found = docs.withColumn("_values", F.when(text.rlike("[0-9@]") & text.rlike(ANY), F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))))

    def replace(value: Column) -> Column:
        kind, new = pseudonym(value, key)
        return F.struct(kind.alias("kind"), new.alias("new"))

    replaced = found.withColumn("_new", F.transform("_values", replace))
    gaps = F.split(text, ANY, -1)
    rebuilt = F.array_join(F.zip_with(gaps, F.transform("_new", lambda n: n.new), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    kinds = F.filter(F.transform("_new", lambda n: n.kind), lambda kind: kind.isNotNull())
    return replaced.withColumns({text_col: F.when(F.col("_values").isNull(), text).otherwise(rebuilt),
                                 "found": F.coalesce(kinds, F.array().cast("array<string>"))}).drop("_values", "_new")


def job(spark: SparkSession, folder: str, key: str = "usagemart") -> DataFrame:
    """All documents with pseudonyms in place of personal data; pass a secret ``key`` for real data."""
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), key)
