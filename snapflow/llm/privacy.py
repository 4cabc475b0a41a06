"""Format-preserving pseudonyms for personal data in text.

Card and bank account numbers, phone numbers, social security numbers, IPv4
addresses and dates are checked for validity and then permuted within their own format by a
keyed Feistel network: equal values get equal pseudonyms in every document,
different values stay different, and the text keeps its shape.  Mail
addresses and long hexadecimal secrets, which have no fixed range, get keyed
hashes.  Everything is one projection over built-in functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

ROUNDS = 8

# What each kind looks like.  Look-behinds let a long run of one character class be tried only once.
MAIL = r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
ACCOUNT = r"(?<![\w-])[A-Z]{2}\d{2}(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})(?![\w-])"
# Four numbers may also name a version.
ADDRESS = r"(?<![\w.])(?<!\b[Vv]ersion )(?<!\b[Rr]elease )(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\w)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
PHONE = (r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
         r"|\d{3}(?<part>[ .-])\d{3}\k<part>\d{4})(?![\w-])")
# A time may follow a date.
DATE = (r"(?<![\w./-])(?:(?:19|20)\d\d(?<dash>[-/])\d\d?\k<dash>\d\d?|\d\d?(?<dot>[./])\d\d?\k<dot>(?:19|20)\d\d)"
        r"(?:(?=T\d\d:?\d\d)|(?![\w/-]|\.\d))")
ANY = "|".join((MAIL, SECRET, ACCOUNT, CARD, ADDRESS, SOCIAL, PHONE, DATE))

DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy",
                "yyyy-M-d", "yyyy/M/d", "d.M.yyyy", "M/d/yyyy", "d/M/yyyy")
FIRST_DAY = "1900-01-01"
SETTING = "spark.snapflow.pseudonymKey"
# Areas 001 to 899 but 666, groups 01 to 99, serial numbers 0001 to 9999.
SOCIAL_RANGE = (898 * 99, 9999)
# The days of 1900 to 2099 are 17 times 4297.
DAY_RANGE = (17, 4297)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def feistel(value: Column, left_range: Column, right_range: Column, key: str, kind: str) -> Column:
    """Permutes the whole numbers below ``left_range * right_range`` among themselves.

    The two halves are shifted in turn by a keyed hash of the other, which is
    a permutation for any two ranges.
    """
    begin = _once(value, lambda n: F.struct(F.call_function("div", n, right_range).alias("left"), (n % right_range).alias("right")))

    def shifted(half: Column, other: Column, size: Column, turn: Column) -> Column:
        code = F.conv(F.substring(_hashed(key, F.lit(kind), size, turn, other), 1, 15), 16, 10).cast("bigint")
        return (half + code % size) % size

    def one_round(state: Column, turn: Column) -> Column:
        left, right = state["left"], state["right"]
        return F.when(turn % 2 == 0, F.struct(shifted(left, right, left_range, turn).alias("left"), right.alias("right"))
                      ).otherwise(F.struct(left.alias("left"), shifted(right, left, right_range, turn).alias("right")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), begin, one_round,
                       lambda state: state["left"] * right_range + state["right"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another digit string of the same length, 2 to 18 digits."""
    long = F.length(digits)
    right = F.floor(long / 2)
    size = lambda n: F.pow(F.lit(10.0), n).cast("bigint")
    made = feistel(digits.cast("bigint"), size(long - right), size(right), key, kind)
    return F.lpad(made.cast("string"), long, F.lit("0"))


def luhn_sum(digits: Column) -> Column:
    """The check sum of card numbers; a valid number's is a multiple of ten."""
    def weighed(total: Column, at: Column) -> Column:
        digit = F.substr(digits, at, F.lit(1)).cast("int")
        double = (F.length(digits) - at) % 2 == 1
        return total + F.when(double, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weighed)


def _same_shape(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in order by ``digits``."""
    begin = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return _once(digits, lambda digits: F.aggregate(
        F.split(found, ""), begin,
        lambda made, char: F.when(char.rlike("[0-9]"), F.struct(
            F.concat(made["text"], F.substr(digits, made["at"], F.lit(1))).alias("text"), (made["at"] + 1).alias("at"))
        ).otherwise(F.struct(F.concat(made["text"], char).alias("text"), made["at"].alias("at"))),
        lambda made: made["text"]))


def _card(found: Column, digits: Column, key: str) -> Column:
    # The first digit names the network and stays; the last one is the check digit.
    inner = permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card")
    check = lambda body: (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    made = _once(F.concat(F.substring(digits, 1, 1), inner), lambda body: F.concat(body, check(body).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, _same_shape(found, made)).otherwise(found)


def _phone(found: Column, digits: Column, key: str) -> Column:
    # The last seven digits name the subscriber.
    fixed = F.length(digits) - 7
    made = F.concat(F.substr(digits, F.lit(1), fixed), permuted_digits(F.substr(digits, fixed + 1), key, "phone"))
    return _same_shape(found, made)


def _social(found: Column, digits: Column, key: str) -> Column:
    """Permutes the valid numbers among themselves by their place in order."""
    part = lambda start, size: F.substring(digits, start, size).cast("bigint")
    area = part(1, 3) - 1 - F.when(part(1, 3) > 666, 1).otherwise(0)
    place = (area * 99 + part(4, 2) - 1) * 9999 + part(6, 4) - 1
    made = F.get(F.transform(F.array(feistel(place, *map(F.lit, SOCIAL_RANGE), key, "social")), lambda n: F.struct(
        F.call_function("div", n, F.lit(99 * 9999)).alias("area"), F.call_function("div", n % (99 * 9999), F.lit(9999)).alias("group"),
        (n % 9999).alias("serial"))), F.lit(0))
    area = made["area"] + 1
    return _same_shape(found, F.format_string("%03d%02d%04d", area + F.when(area >= 666, 1).otherwise(0), made["group"] + 1, made["serial"] + 1))


def account_remainder(account: Column) -> Column:
    """A bank account number modulo 97; a valid one leaves 1."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    value = lambda char: F.ascii(char) - F.when(char.rlike("[0-9]"), 48).otherwise(55)
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(
        (rest * F.when(char.rlike("[0-9]"), 10).otherwise(100) + value(char)) % 97))


def _account(found: Column, key: str) -> Column:
    """Country and bank letters stay, the last digits (18 at most) are permuted, the check digits follow."""
    account = F.replace(found, F.lit(" "), F.lit(""))
    digits = F.regexp_replace(F.substr(account, F.lit(5)), "[^0-9]", "")
    some = F.least(F.length(digits), F.lit(18))
    fixed = F.length(digits) - some
    other = F.concat(F.substr(digits, F.lit(1), fixed), permuted_digits(F.substr(digits, fixed + 1), key, "account"))
    unchecked = lambda other: _same_shape(
        F.concat(F.substring(account, 1, 2), F.lit("00"), F.substr(account, F.lit(5))), F.concat(F.lit("00"), other))
    check = lambda other: F.lpad((98 - _once(unchecked(other), account_remainder)).cast("string"), 2, "0")
    valid = (account_remainder(account) == 1) & (F.length(digits) > 1)
    made = _once(other, lambda other: F.concat(check(other), other))
    return F.when(valid, _same_shape(found, made)).otherwise(found)


def _address(found: Column, key: str) -> Column:
    number = F.aggregate(F.split(found, r"\."), F.lit(0).cast("bigint"), lambda n, part: n * 256 + part.cast("int"))
    made = feistel(number, F.lit(65536), F.lit(65536), key, "address")
    return _once(made, lambda made: F.concat_ws(
        ".", *[F.shiftright(made, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)]))


def _date(found: Column, key: str) -> Column:
    read = lambda form: F.call_function("try_to_date", found, form)
    form = F.get(F.filter(F.array(*map(F.lit, DATE_FORMATS)), lambda f: read(f).isNotNull()), F.lit(0))
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(read(form), first).cast("bigint")
    other = F.date_add(first, feistel(day, *map(F.lit, DAY_RANGE), key, "date").cast("int"))
    return F.coalesce(F.call_function("date_format", other, form), found)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` found; what fails its check stays as it is."""
    return _once(F.regexp_replace(found, "[^0-9]", ""), lambda digits: _pseudonym(found, digits, key))


def _pseudonym(found: Column, digits: Column, key: str) -> Column:
    is_kind = lambda shape: found.rlike(f"^(?:{shape})$")
    code = _hashed(key, F.lower(found))
    secret = F.substr(F.concat(code, _hashed(key, code)), F.lit(1), F.length(found))
    return (F.when(found.contains("@"), F.concat(F.lit("u"), F.substring(code, 1, 12), F.lit("@example.com")))
            .when(is_kind(CARD), _card(found, digits, key))
            .when(is_kind(SECRET), F.when(found == F.upper(found), F.upper(secret)).otherwise(secret))
            .when(is_kind(ADDRESS), _address(found, key))
            .when(is_kind(ACCOUNT), _account(found, key))
            .when(is_kind(SOCIAL), _social(found, digits, key))
            .when(is_kind(DATE), _date(found, key))
            .otherwise(_phone(found, digits, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; other columns and all rows stay.

    The same ``key`` gives the same pseudonyms in every run.  A null text
    stays null and a text without personal data stays as it is.
    """
    def replaced(line: Column) -> Column:
        made = F.transform(F.regexp_extract_all(line, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
        parts = F.zip_with(F.split(line, ANY, -1), made, lambda before, value: F.concat(before, F.coalesce(value, F.lit(""))))
        return F.array_join(parts, "")

    # No value spans lines, and every kind has a digit or an @: other lines are never searched.
    changed = F.array_join(F.transform(F.split(F.col(f"`{text}`"), "\n", -1), lambda line: F.when(
        line.rlike("[0-9@]"), replaced(line)).otherwise(line)), "\n")
    return docs.select(*[changed.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def session_key(spark: SparkSession) -> str:
    """The secret in ``spark.snapflow.pseudonymKey``; a random one for this session if it is not set.

    With a key of its own, each run gives other pseudonyms, and nobody can
    compute them.  Set one to link texts that are prepared at different times.
    """
    key = spark.conf.get(SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(SETTING, key)
    return key


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table with pseudonyms under the session's key."""
    return pseudonymise(read_table(spark, data_dir, "documents"), session_key(spark))
