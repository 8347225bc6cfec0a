"""Format-preserving pseudonyms for personal data.

Card numbers, phone numbers, social security numbers, e-mail names, IP addresses and
dates are found by pattern and validated.  Each is then permuted by a keyed Feistel
network within its own format: digits stay digits, a card keeps a valid check digit, a
date stays a date.  A permutation maps equal values to equal pseudonyms in every text,
and different ones to different ones.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from txnscope.llm.language_fit import _let

ROUNDS = 8
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\d(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d.])\d{2}\.\d{2}\.\d{4}(?![\d]|\.\d)|(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ANY = "|".join((EMAIL, DATE, ADDRESS, SOCIAL_SECURITY, PHONE, CARD))
# Days from 1900-01-01 on that dates are permuted in: 250 * 292, up to the end of 2099.
DAYS = (250, 292)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _moved(half: Column, key: Column) -> Column:
    """Every digit and ASCII letter moved within its kind by an amount that depends on ``key`` and its place."""
    def move(char: Column, at: Column) -> Column:
        code, by = F.ascii(char), F.xxhash64(key, at)
        within = lambda low, n: F.char(F.lit(low) + F.pmod(code - low + F.pmod(by, F.lit(n)), F.lit(n)))
        return F.when(char.rlike("^[0-9]$"), within(48, 10)).when(char.rlike("^[a-z]$"), within(97, 26)).when(char.rlike("^[A-Z]$"), within(65, 26)).otherwise(char)
    return F.array_join(F.transform(F.regexp_extract_all(half, F.lit("."), F.lit(0)), move), "")


def permute_characters(value: Column, key: str) -> Column:
    """Feistel network over the two halves of a string; each place keeps its kind of character."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(value.substr(F.lit(1), half).alias("a"), value.substr(half + 1, F.length(value)).alias("b"))
    ends = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda x, n: F.struct(x["b"].alias("a"), _moved(x["a"], F.xxhash64(F.lit(key), n, x["b"])).alias("b")))
    return _let(ends, lambda x: F.concat(x["a"], x["b"]))


def permute_number(value: Column, low: int, high: int, key: str) -> Column:
    """Feistel network over numbers below ``low * high``, as a pair of remainders."""
    start = F.struct(F.floor(value / high).cast("long").alias("a"), F.pmod(value, F.lit(high)).cast("long").alias("b"))

    def step(x: Column, n: Column) -> Column:
        a = F.pmod(x["a"] + F.pmod(F.xxhash64(F.lit(key), n, x["b"]), F.lit(low)), F.lit(low))
        return _let(a, lambda a: F.struct(a.alias("a"), F.pmod(x["b"] + F.pmod(F.xxhash64(F.lit(key), -n, a), F.lit(high)), F.lit(high)).alias("b")))

    return _let(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, step), lambda x: x["a"] * high + x["b"])


def _check_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, every second one doubled, counted from the end."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == doubled, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits``, one after the other."""
    return F.array_join(F.transform(F.regexp_extract_all(shape, F.lit("(?s)."), F.lit(0)), lambda char, at: F.when(
        char.rlike("^[0-9]$"), F.substring(digits, F.length(_digits(F.substring(shape, F.lit(1), at + 1))), F.lit(1)),
    ).otherwise(char)), "")


def _card(value: Column, key: str) -> Column:
    """The first digit names the network and stays; the last is the check digit."""
    def change(digits: Column) -> Column:
        size = F.length(digits)
        body = F.concat(digits.substr(1, 1), permute_characters(digits.substr(F.lit(2), size - 2), key))
        return _let(body, lambda b: F.concat(b, F.pmod(-_check_sum(b, 1), F.lit(10)).cast("string")))
    return _let(_digits(value), lambda d: F.when(_check_sum(d, 0) % 10 == 0, _let(change(d), lambda new: _refill(value, new))).otherwise(value))


def _last_digits(value: Column, count: int, key: str) -> Column:
    """The last ``count`` digits are permuted; area and exchange keep their leading digits."""
    return _let(_digits(value), lambda d: _refill(value, F.concat(d.substr(F.lit(1), F.length(d) - count), permute_characters(F.right(d, F.lit(count)), key))))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))

    def change(x: Column) -> Column:
        number = permute_number(((x[0] * 256 + x[1]) * 256 + x[2]) * 256 + x[3], 1 << 16, 1 << 16, key)
        return _let(number, lambda n: F.array_join(F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda s: F.floor(n / F.pow(F.lit(2.0), s)).cast("long") % 256), "."))
    return _let(parts, lambda x: F.when(F.forall(x, lambda p: p < 256), change(x)).otherwise(value))


def _date(value: Column, pattern: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit("1900-01-01").cast("date"))
    new = lambda d: F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), permute_number(d, *DAYS, key).cast("int")), pattern)
    return _let(day, lambda d: F.when((d >= 0) & (d < DAYS[0] * DAYS[1]), new(d)).otherwise(value))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; values that fail their check stay as they are."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    at = F.instr(value, "@")
    return (
        F.when(at > 0, F.concat(permute_characters(value.substr(F.lit(1), at - 1), key), value.substr(at, F.length(value))))
        .when(whole(r"\d{4}-\d{2}-\d{2}"), _date(value, "yyyy-MM-dd", key))
        .when(whole(r"\d{2}\.\d{2}\.\d{4}"), _date(value, "dd.MM.yyyy", key))
        .when(whole(r"\d{2}/\d{2}/\d{4}"), F.when(value.substr(1, 2) <= "12", _date(value, "MM/dd/yyyy", key)).otherwise(_date(value, "dd/MM/yyyy", key)))
        .when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), _address(value, key))
        .when(whole(r"\d{3}-\d{2}-\d{4}"), _last_digits(value, 8, key))
        .when(whole(PHONE), _last_digits(value, 6, key))
        .otherwise(_card(value, key))
    )


def replace_identifiers(docs: DataFrame, key: str, text: str = "text", into: str = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and how many values were replaced in column ``into``.

    ``key`` is the secret of the permutation: the same key gives the same pseudonyms.
    Null texts stay null with 0 replaced, and texts without personal data stay
    unchanged.  A column named as ``into`` is replaced.
    """
    whole = F.col(f"`{text}`")

    def rebuilt(found: Column) -> Column:
        between = F.split(whole, ANY)
        new = F.transform(found, lambda x: pseudonym(x, key))
        return _let(new, lambda n: F.struct(
            F.array_join(F.flatten(F.zip_with(between, n, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "").alias("text"),
            F.size(F.filter(F.zip_with(found, n, lambda a, b: a != b), lambda x: x)).cast("long").alias("count"),
        ))

    found = F.when(whole.rlike("[0-9@]") & whole.rlike(ANY), _let(F.regexp_extract_all(whole, F.lit(ANY), F.lit(0)), rebuilt))
    columns = [c for c in docs.columns if c != into]
    changed = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), found.alias("new"))
    return changed.select(
        *(F.coalesce("new.text", F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c) for c in columns),
        F.coalesce("new.count", F.lit(0)).cast("long").alias(into),
    )
