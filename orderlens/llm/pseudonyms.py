"""Pseudonyms for personal numbers that keep their format.

Card numbers, phone numbers, IPv4 addresses and dates are replaced by other
values of the same format: a keyed Feistel network permutes the values within
their format. So no value remains, two different values never become one, and
equal values stay equal in every document. E-mail addresses and long hex
secrets are no numbers; they get keyed digests in their own format. A secret
has one pseudonym in small letters and in capitals, written in the case found.

Only valid values are replaced: card numbers with a right check digit (which
the pseudonym has too), addresses with parts up to 255, and dates that exist.
Other text stays as it was, to the character. Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus

ROUNDS = 8

#: First day and number of days of the dates that are permuted (to 2099).
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)

#: Kind -> pattern, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[A-Za-z0-9-]{1,63}"
             r"(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]{0,63}[0-9])"
              r"(?=[0-9]{0,63}[A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}"
               r"(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\.?\d)"
             r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "card": r"(?<!\d)(?<!\d[.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *parts), 256)


def feistel(value: Column, left: Column, right: Column, key: str) -> Column:
    """Permute the numbers from 0 up to ``left * right`` by a key.

    A value is a half below ``left`` and a half below ``right``. Each round
    adds a keyed digest of one half to the other, modulo its size, which can
    be undone, so no two values meet.
    """
    def state(a: Column, b: Column, m: Column, n: Column) -> Column:
        return F.struct(*[c.cast("long").alias(x)
                          for c, x in zip((a, b, m, n), "abmn")])

    def turn(s: Column, i: Column) -> Column:
        added = F.conv(F.substring(_digest(key, i, s["n"], s["b"]), 1, 14),
                       16, 10).cast("long")
        return state(s["b"], F.pmod(s["a"] + added, s["m"]), s["n"], s["m"])

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        state(F.floor(value.cast("decimal(20,0)") / right), F.pmod(value, right),
              left, right),
        turn, lambda s: s["a"] * right + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permuted(digits: Column, key: str) -> Column:
    """A string of up to 18 digits, permuted among those of its length."""
    size = F.length(digits)
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    half = F.floor(size / 2).cast("int")
    return F.lpad(feistel(digits.cast("long"), power(half), power(size - half),
                          key).cast("string"), size, "0")


def _luhn(digits: Column) -> Column:
    """Sum that is a multiple of ten where the last digit is right."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(
        2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x)


def _laid_out(digits: Column, pattern: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``pattern``."""
    return F.array_join(F.transform(F.split(pattern, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substring(digits, F.length(_digits(
            F.substring(pattern, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _card(m: Column, key: str) -> Column:
    digits = _digits(m)
    new = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(-_luhn(F.concat(new, F.lit("0"))), F.lit(10))
    return F.when(_luhn(digits) % 10 == 0, _laid_out(
        F.concat(new, check.cast("string")), m))


def _phone(m: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(m, r"^(?:\+\d{1,3}(?=[ (-]))?", 0)
    rest = F.substring(m, F.length(code) + 1, F.length(m))
    return F.concat(code, _laid_out(_permuted(_digits(rest), key), rest))


def _address(m: Column, key: str) -> Column:
    part = F.split(m, r"\.")
    number = sum((F.get(part, F.lit(i)).cast("long") * 256 ** (3 - i)
                  for i in range(1, 4)), F.get(part, F.lit(0)).cast("long")
                 * 256 ** 3)
    new = feistel(number, F.lit(65536), F.lit(65536), key)
    return F.concat_ws(".", *[F.shiftright(new, 24 - 8 * i).bitwiseAND(255)
                              for i in range(4)])


def _date(m: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(m, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    return F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(
        day, *map(F.lit, DAYS), key).cast("int")).cast("string")


def _secret(m: Column, key: str) -> Column:
    new = F.substring(_digest(key, F.lower(m)), F.lit(1), F.length(m))
    return F.when(m == F.upper(m), F.upper(new)).otherwise(new)


def _kind(m: Column) -> Column:
    """The kind of a match; a pattern may look at what stands around it, so
    the order and the marks in the match decide."""
    return (F.when(m.contains("@"), "email")
            .when(m.rlike("^[0-9A-Fa-f]{32,}$"), "secret")
            .when(m.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
            .when(m.rlike(r"^\d{4}-\d\d-\d\d$"), "date")
            .when(m.rlike(r"^[+(]"), "phone").otherwise("card"))


def _pseudonym(m: Column, key: str) -> Column:
    """The match's pseudonym, or null where it is not valid."""
    kind = _kind(m)
    return (F.when(kind == "email", F.concat(F.lit("u"), F.substring(
                _digest(key, F.lower(m)), 1, 16), F.lit("@mail.invalid")))
            .when(kind == "secret", _secret(m, key))
            .when(kind == "address", _address(m, key))
            .when(kind == "date", _date(m, key))
            .when(kind == "phone", _phone(m, key))
            .otherwise(_card(m, key)))


def pseudonymise(texts: DataFrame, key: str) -> DataFrame:
    """Replace the personal values in ``text``.

    Reads ``doc_id`` and ``text`` and returns them with ``kinds``: the kind of
    each replaced value, in the order of the text. ``key`` is the secret that
    links equal values; keep it to get the same pseudonyms again.
    """
    found = texts.select("doc_id", "text", F.when(
        F.col("text").rlike("[0-9@]"),
        F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("found"))
    new = found.withColumn("new", F.transform(
        "found", lambda m: F.struct(_kind(m).alias("kind"),
                                    _pseudonym(m, key).alias("value"))))
    # The text between the matches, each followed by what replaces the match.
    parts = F.zip_with(
        F.split("text", ANY, -1),
        F.zip_with("found", "new", lambda m, n: F.coalesce(n["value"], m)),
        lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    valid = F.filter("new", lambda n: n["value"].isNotNull())
    return new.select(
        "doc_id", F.when(F.size("found") > 0, F.array_join(parts, ""))
        .otherwise(F.col("text")).alias("text"),
        F.coalesce(F.transform(valid, lambda n: n["kind"]),
                   F.array().cast("array<string>")).alias("kinds"))


def pseudonymised_documents(spark: SparkSession, base: str,
                            key: str = "corpus") -> DataFrame:
    """Every document with pseudonyms in place of its personal values."""
    done = pseudonymise(read_corpus(spark, base, "documents"), key)
    return done.select("doc_id", F.size("kinds").cast("long").alias("n_values"),
                       F.array_join(F.array_sort(F.array_distinct("kinds")), ",")
                       .alias("kinds"), "text")
