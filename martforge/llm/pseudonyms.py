"""Format-preserving pseudonyms for personal data, in SQL functions.

Card numbers, phone numbers, network addresses and dates are found by pattern,
validated, and permuted by a keyed Feistel network within their own format: a
valid card number becomes another valid card number with the same separators,
a date another date.  The permutation depends on the key and the value alone,
so equal values stay equal across documents, and different values different.
E-mail addresses and secrets get keyed stand-ins of the same form.  A secret
runs to its closing quote or the next blank, however long it is.

Matches that fail validation, such as a long number with a wrong check digit,
are left as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.tables import read_table

ROUNDS = 10
#: Days from 1900-01-01 to 2099-12-31 are 17 times 4297.
FIRST_DAY, LAST_DAY, DAY_SIDES = "1900-01-01", "2099-12-31", (17, 4297)

#: What stands before a secret, up to its opening quote.
SECRET_NAME = r"(?i:token|secret|key|word)[\x22'`]?\x20?[=:]\x20?[\x22'`]?"
#: What may stand between two digits of an international phone number, which has 7 to 15 in any grouping (10 behind +1 and +7).
_GAP = r"(?:[\x20\xA0./-]|\x20?\(|\)[\x20-]?)?"
#: What each kind looks like; repeats are possessive or bounded, so long texts are scanned once.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": SECRET_NAME + r"(?=[\w./+=-]{16})(?=[A-Za-z_./+=-]{0,127}\d)[^\s\x22'`]++",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![/-]?\d)",
    "phone": rf"(?:(?<![\d+]|UTC|GMT)\+(?:[17](?:{_GAP}\d){{10}}|[1-9](?:{_GAP}\d){{6,14}}(?<=[\d-]\d))"
    r"|(?:(?<![\d(+])\(\d{3}\)|(?<![\d.+-])\d{3}(?=[.-]\d{3}[.-]\d{4}))[\x20.-]?\d{3}[\x20.-]?\d{3,4})(?!\d)",
    "card": r"(?<![\w.+-])\d(?:[\x20-]?\d){12,18}(?![\w-])",
}


def _draw(key: Column, *parts: Column) -> Column:
    """60 keyed bits that depend on all parts."""
    text = F.concat_ws(":", key, *(p.cast("string") for p in parts), key)
    return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long")


def _feistel(key: Column, tag: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Permute the pairs of numbers below ``left_size`` and ``right_size``: (left, right)."""

    def turn(s: Column, r: Column) -> Column:
        moved_left = F.pmod(s["left"] + F.pmod(_draw(key, F.lit(tag), r, s["right"]), left_size), left_size)
        moved_right = F.pmod(s["right"] + F.pmod(_draw(key, F.lit(tag), r, s["left"]), right_size), right_size)
        even = r % 2 == 0
        return F.struct(F.when(even, moved_left).otherwise(s["left"]).alias("left"), F.when(even, s["right"]).otherwise(moved_right).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permute_digits(key: Column, tag: str, digits: Column) -> Column:
    """Another string of as many digits, up to 36."""
    n = F.char_length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    moved = _feistel(key, tag, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), size(half), size(n - half))
    return F.transform(F.array(moved), lambda m: F.concat(
        F.lpad(m["left"].cast("string"), half, "0"), F.lpad(m["right"].cast("string"), n - half, "0")))[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _luhn(digits: Column, first: int) -> Column:
    """Sum of the digits from the right, where every second one is doubled and its digits added."""

    def add(s: Column, d: Column) -> Column:
        twice = d.cast("int") * 2
        value = F.when(s["i"] % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d.cast("int"))
        return F.struct((s["sum"] + value).alias("sum"), (s["i"] + 1).alias("i"))

    return F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(first).alias("i")), add)["sum"]


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""

    def put(s: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(s["text"], F.when(is_digit, F.substring(digits, s["i"], F.lit(1))).otherwise(c)).alias("text"),
            (s["i"] + is_digit.cast("int")).alias("i"))

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("i")), put)["text"]


def _card(key: Column, value: Column) -> Column:
    """First digit kept, the others permuted, check digit made anew."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), _permute_digits(key, "card", F.substring(digits, F.lit(2), F.char_length(digits) - 2)))
    whole = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-_luhn(b, 1), F.lit(10)).cast("string")))[0]
    return F.when(_luhn(digits, 0) % 10 == 0, _refill(value, whole))


def _phone(key: Column, value: Column) -> Column:
    """Country code kept, the national number permuted."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[^0-9])", 0)
    rest = F.substring(value, F.char_length(code) + 1, F.char_length(value))
    return F.concat(code, _refill(rest, _permute_digits(key, "phone", _digits(rest))))


def _address(key: Column, value: Column) -> Column:
    part = [F.split_part(value, F.lit("."), F.lit(i)).cast("int") for i in (1, 2, 3, 4)]
    side = F.lit(1 << 16)
    moved = _feistel(key, "address", part[0] * 256 + part[1], part[2] * 256 + part[3], side, side)
    text = F.transform(F.array(moved), lambda m: F.concat_ws(".", *(
        x.cast("string") for s in ("left", "right") for x in (F.shiftright(m[s], 8), m[s].bitwiseAND(F.lit(255))))))[0]
    return F.when(reduce(lambda a, b: a & b, (p <= 255 for p in part)), text)


def _date(key: Column, value: Column) -> Column:
    """The first of the formats year-month-day, day-month-year and month-day-year that gives a date of 1900 to 2099."""
    shapes = [("yyyy-MM-dd", "-")] + [(f"{a}{s}{b}{s}yyyy", s) for s in "./" for a, b in (("dd", "MM"), ("MM", "dd"))]
    out = F.lit(None).cast("string")
    for shape, _ in reversed(shapes):
        day = F.try_to_timestamp(value, F.lit(shape)).cast("date")
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        moved = _feistel(key, "date", F.floor(number / DAY_SIDES[1]), number % DAY_SIDES[1], *map(F.lit, DAY_SIDES))
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["left"] * DAY_SIDES[1] + moved["right"]).cast("int"))
        out = F.when(day.between(FIRST_DAY, LAST_DAY), F.date_format(new, shape)).otherwise(out)
    return out


def _letters(key: Column, tag: str, value: Column, size: Column) -> Column:
    drawn = F.sha2(F.concat_ws(":", key, F.lit(tag), value, key).cast("binary"), 256)
    return F.substring(F.repeat(drawn, F.ceil(size / 64).cast("int")), F.lit(1), size)


def _secret(key: Column, value: Column) -> Column:
    """Name and punctuation behind the secret kept, the secret replaced by as many letters and digits."""
    name = F.regexp_extract(value, f"^{SECRET_NAME}", 0)
    end = F.regexp_extract(value, r"[.,;:!?)\]}>]{1,3}$", 0)
    size = F.char_length(value) - F.char_length(name) - F.char_length(end)
    return F.concat(name, _letters(key, "secret", F.substring(value, F.char_length(name) + 1, size), size), end)


def _pseudonym(key: Column, value: Column) -> Column:
    """Stand-in for one match, or the match itself where it isn't valid."""
    is_kind = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    email = F.concat(F.lit("u"), _letters(key, "email", F.lower(value), F.lit(12)), F.lit("@example.com"))
    new = F.when(value.rlike(f"^{SECRET_NAME}"), _secret(key, value)).when(value.contains("@"), email)
    for kind, make in (("address", _address), ("date", _date), ("card", _card), ("phone", _phone)):
        new = new.when(is_kind(kind), make(key, value))
    return F.coalesce(new, value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, how many values were.

    A NULL text stays NULL, with 0 replaced.  Use one secret ``key`` for all
    documents whose values should stay linked.
    """
    pattern, secret = "|".join(PATTERNS.values()), F.lit(key)
    has_any = F.col("text").rlike("[0-9@]")  # every pattern needs one of these, and most texts have none
    found = docs.withColumn("_found", F.when(has_any, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    made = found.withColumn("_made", F.transform("_found", lambda v: _pseudonym(secret, v)))
    between = F.split("text", pattern, -1)
    joined = F.array_join(F.zip_with(between, F.col("_made"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_made", lambda a, b: a != b), lambda x: x))
    return made.withColumns({
        "text": F.when(F.size("_found") > 0, joined).otherwise(F.col("text")),
        "n_replaced": F.greatest(F.coalesce(changed, F.lit(0)), F.lit(0)),
    }).drop("_found", "_made")


def private_key(spark: SparkSession) -> str:
    """The key in ``spark.martforge.pseudonym.key``; without one, a key that only suits trials."""
    return spark.conf.get("spark.martforge.pseudonym.key", "trial key, not secret")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text, n_replaced) of every document in ``folder``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, private_key(spark))
