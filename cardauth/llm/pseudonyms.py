"""Format-preserving pseudonyms for personal data in texts.

Card, phone and social security numbers, network addresses and dates are
replaced by others of the same format. Each value goes through a keyed Feistel
permutation of all valid values of its format: equal values get equal
pseudonyms in every document, different ones never collide, and without the key
they can't be turned back. Mail addresses, which have no such finite format, get
a keyed hash. Only validated values are touched, and pseudonyms are valid too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "0001-01-01"
#: Dates move within blocks of 101 x 709 days, nearly two centuries. 51 blocks make up the years 1 to 9999.
DAY_ROWS, DAY_COLUMNS = 101, 709

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
DATE = r"\d{4}-\d{2}-\d{2}"
CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
#: Any of them, not inside a longer word or number.
PERSONAL = (
    rf"(?<![A-Za-z0-9.+%_-])(?:{MAIL}|{PHONE}|{SOCIAL}|{ADDRESS}|{DATE}|{CARD})"
    r"(?![A-Za-z0-9_@]|[.-]\d)"
)


def keyed(key: Column, kind: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, F.lit(kind), *(p.cast("string") for p in parts)), 256)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def permuted(
    left: Column, right: Column, rows: int, columns: int, key: Column, kind: str
) -> Column:
    """A keyed permutation of all pairs (l, r) with l < rows and r < columns, as a struct.

    A Feistel network: by turns, one half is shifted by a keyed hash of the other.
    """

    def shift(part: Column, turn: Column) -> Column:
        return F.conv(F.substring(keyed(key, kind, turn, part), 1, 15), 16, 10).cast("long")

    def turn(now: Column, nth: Column) -> Column:
        new = F.pmod(now["l"] + shift(now["r"], 2 * nth), F.lit(rows))
        return named(
            new,
            lambda new: F.struct(
                new.alias("l"), F.pmod(now["r"] + shift(new, 2 * nth + 1), F.lit(columns)).alias("r")
            ),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS // 2 - 1)), start, turn)


def woven(between: Column, inserted: Column) -> Column:
    """``between`` with ``inserted`` in its gaps, as one string."""
    pairs = F.zip_with(between, inserted, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.array_join(pairs, "")


def luhn_sum(payload: Column) -> Column:
    """Sum of the digits of a number without its check digit, every second one doubled."""
    return F.aggregate(
        F.transform(
            F.split(F.reverse(payload), ""),
            lambda c, k: F.when(k % 2 == 1, c.cast("int")).otherwise(
                F.floor(c.cast("int") / 5).cast("int") + c.cast("int") * 2 % 10
            ),
        ),
        F.lit(0),
        lambda total, digit: total + digit,
    )


def with_digits(value: Column, new: Column) -> Column:
    """``value`` with its digits replaced by those of ``new``, all else in place."""
    return woven(F.split(value, r"\d"), F.split(new, ""))


def part(text: Column, start: int, size: int) -> Column:
    return F.substring(text, start, size).cast("long")


def both_halves(pair: Column, left_size: int, right_size: int) -> Column:
    return named(
        pair,
        lambda p: F.concat(
            F.lpad(p["l"].cast("string"), left_size, "0"), F.lpad(p["r"].cast("string"), right_size, "0")
        ),
    )


def new_card(plain: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last is the new check digit."""
    size = F.length(plain) - 1
    options = F.lit(None)
    for n in range(12, 19):
        half = n // 2
        pair = permuted(
            part(plain, 1, half), part(plain, half + 1, n - half), 10**half, 10 ** (n - half), key, f"card{n}"
        )
        options = F.when(size == n, both_halves(pair, half, n - half)).otherwise(options)
    return named(
        options, lambda payload: F.concat(payload, ((10 - luhn_sum(payload) % 10) % 10).cast("string"))
    )


def new_phone(plain: Column, key: Column) -> Column:
    """Area code, exchange and line number may be any digits; a leading 1 stays."""
    ten = F.substring(plain, -10, 10)
    pair = permuted(part(ten, 1, 3), part(ten, 4, 7), 1000, 10_000_000, key, "phone")
    return F.concat(F.when(F.length(plain) > 10, "1").otherwise(""), both_halves(pair, 3, 7))


def new_social(plain: Column, key: Column) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area = part(plain, 1, 3)
    area = area - F.when(area > 666, 2).otherwise(1)
    rest = (part(plain, 4, 2) - 1) * 9999 + part(plain, 6, 4) - 1
    return named(
        permuted(area, rest, 898, 99 * 9999, key, "social"),
        lambda p: F.concat(
            F.lpad((p["l"] + F.when(p["l"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
            F.lpad((F.floor(p["r"] / 9999) + 1).cast("string"), 2, "0"),
            F.lpad((p["r"] % 9999 + 1).cast("string"), 4, "0"),
        ),
    )


def new_address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 1 << 16, 1 << 16, key, "address")
    halves = lambda x: [F.floor(x / 256).cast("string"), (x % 256).cast("string")]
    return named(pair, lambda p: F.concat_ws(".", *halves(p["l"]), *halves(p["r"])))


def new_date(value: Column, key: Column) -> Column:
    first, size = F.lit(FIRST_DAY).cast("date"), DAY_ROWS * DAY_COLUMNS
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first)
    inside = F.pmod(day, F.lit(size))
    pair = permuted(F.floor(inside / DAY_COLUMNS), inside % DAY_COLUMNS, DAY_ROWS, DAY_COLUMNS, key, "date")
    moved = (day - inside + pair["l"] * DAY_COLUMNS + pair["r"]).cast("int")
    return F.date_format(F.date_add(first, moved), "yyyy-MM-dd")


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one match of ``PERSONAL``; the value itself if it isn't valid."""
    plain = F.regexp_replace(value, r"\D", "")
    is_kind = lambda pattern: F.rlike(value, F.lit(f"^(?:{pattern})$"))
    valid_card = (luhn_sum(F.left(plain, F.length(plain) - 1)) + F.right(plain, F.lit(1)).cast("int")) % 10 == 0
    mail = F.concat(F.lit("u"), F.left(keyed(key, "mail", F.lower(value)), F.lit(16)), F.lit("@mail.invalid"))
    return (
        F.when(F.contains(value, F.lit("@")), mail)
        .when(is_kind(PHONE), with_digits(value, new_phone(plain, key)))
        .when(is_kind(SOCIAL), with_digits(value, new_social(plain, key)))
        .when(is_kind(ADDRESS), new_address(value, key))
        .when(is_kind(DATE), F.coalesce(new_date(value, key), value))
        .when(valid_card, with_digits(value, new_card(plain, key)))
        .otherwise(value)
    )


def pseudonymize(docs: DataFrame, key: str | DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the column ``n_replaced``.

    ``key`` must stay secret and the same wherever values shall stay linked. It may be a
    DataFrame of one row and column, such as a protected file. The query plan, and with it
    Spark's event log, names where the key comes from but not the key. All
    other columns and rows stay as they are; a null text stays null and has 0.
    An ``n_replaced`` that ``docs`` has already is replaced.
    """
    if isinstance(key, str):
        key = docs.sparkSession.createDataFrame([(key,)], "key string")
    longest = max(map(len, docs.columns))
    held, found, new = (f"{name}{'_' * longest}" for name in ("key", "found", "new"))  # no column has such a name
    rows = docs.withColumn(held, key.scalar())
    rows = rows.withColumn(found, F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))
    rows = rows.withColumn(new, F.transform(found, lambda value: pseudonym(value, F.col(held))))
    changed = F.aggregate(
        F.zip_with(found, new, lambda a, b: (a != b).cast("long")), F.lit(0).cast("long"), lambda n, x: n + x
    )
    text = F.when(F.size(found) > 0, woven(F.split("text", PERSONAL), F.col(new))).otherwise(F.col("text"))
    rows = rows.withColumns({"text": text, "n_replaced": F.coalesce(changed, F.lit(0))})
    return rows.drop(held, found, new)
