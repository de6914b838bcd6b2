"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value found in a text is replaced by another value of the same format: a card
number stays a card number with a right check digit, an IPv4 address an IPv4
address, a date a calendar date. The replacement is a keyed permutation of all
values of the format (a Feistel network whose halves are added modulo their
ranges), so equal values get equal pseudonyms in every document, different
values never collide, and nobody without the key can go back.

Everything is a column expression. Texts without a candidate pass through after
one regular-expression test.

Defined results: a NULL text stays NULL with 0 replacements; an empty text stays
empty; a value that fails validation (a wrong check digit, an octet above 255, the
30th of February) stays as it is. Rows and other columns never change, but a column with
the name of the count is replaced.

Covered are e-mail addresses, IPv4 addresses, card numbers, US social security numbers,
phone numbers with a country code or as (555) 123-4567, and dates as 2024-02-29 (also before
a time), 2/29/2024 and 29.2.2024. Equal dates and phone numbers stay equal across these forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# The possessive ++ keeps the JVM's stack flat on an address with thousands of dots.
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++"
DATE = r"(?<![\w-])(?:18|19|20|21)\d\d-[01]\d-[0-3]\d(?!-|(?!T\d\d:)\w)"
OTHER_DATE = r"(?<![\w./-])(?:[01]?\d/[0-3]?\d/|[0-3]?\d\.[01]?\d\.)(?:18|19|20|21)\d\d(?![\w/-])"
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3,4}[ -]?\d{3,4}|\+\d{2,3}[ .-]\d(?:[ .-]\d\d){4}|\+\d{8,15}"
         r"|\(\d{3}\) ?\d{3}-\d{4})(?!\w)")
# Country calling codes: one digit, these two digits, else three digits.
COUNTRY_CODE = r"^\+(?:1|7|20|27|3[0-469]|4[0-13-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
CANDIDATE = "|".join((EMAIL, DATE, IPV4, OTHER_DATE, PHONE, SOCIAL, CARD))
# Every candidate holds an @ or, apart from separators, at least four digits.
HINT = r"@|\d[ .()-]{0,2}\d[ .()-]{0,2}\d[ .()-]{0,2}\d"

# The 400-year calendar cycle from 1800-01-01 has 146,097 = 189 x 773 days.
CYCLE_START, CYCLE_HIGH, CYCLE_LOW = "1800-01-01", 189, 773


def _rounds() -> Column:
    return F.array(*[F.lit(i) for i in range(ROUNDS)])


def _long(value: Column | int) -> Column:
    return (F.lit(value) if isinstance(value, int) else value).cast("long")


def feistel(left: Column, right: Column, a: Column | int, b: Column | int, key: str, kind: str) -> Column:
    """Keyed permutation of the pairs 0 <= left < a, 0 <= right < b, as a struct (l, r)."""
    a, b = _long(a), _long(b)

    def keyed(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def mix(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(s["l"] + keyed(i, s["r"]), a)).otherwise(s["l"]).alias("l"),
            F.when(even, s["r"]).otherwise(F.pmod(s["r"] + keyed(i, s["l"]), b)).alias("r"),
        )

    start = F.struct(_long(left).alias("l"), _long(right).alias("r"))
    return F.aggregate(_rounds(), start, mix)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute a string of 2 to 18 digits within its length."""
    n = F.length(digits)
    low = F.floor(n / 2).cast("int")
    high = n - low
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    pair = feistel(F.substring(digits, F.lit(1), high), F.substring(digits, high + 1, low),
                   power(high), power(low), key, kind)
    return F.concat(F.lpad(pair["l"].cast("string"), high, "0"), F.lpad(pair["r"].cast("string"), low, "0"))


def _refill(shape: Column, digits: Column) -> Column:
    """Write ``digits`` into the digit places of ``shape``, separators unchanged."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("k"))

    def put(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(s["out"], F.when(digit, F.substring(digits, s["k"], F.lit(1))).otherwise(c)).alias("out"),
                        (s["k"] + digit.cast("int")).alias("k"))

    return F.aggregate(F.split(shape, ""), start, put, lambda s: s["out"])


def _check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` a valid card number (Luhn's rule)."""
    doubled = F.transform(F.split(F.reverse(payload), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda x, y: x + F.coalesce(y, F.lit(0))), F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    valid = F.substring(digits, -1, 1) == _check_digit(payload)
    new = _permute_digits(payload, key, "card")
    return F.when(valid, _refill(value, F.concat(new, _check_digit(new))))


def _ipv4(value: Column, key: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    valid = (part(0) < 256) & (part(1) < 256) & (part(2) < 256) & (part(3) < 256)
    pair = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), 65536, 65536, key, "ipv4")
    octets = [F.floor(pair["l"] / 256), pair["l"] % 256, F.floor(pair["r"] / 256), pair["r"] % 256]
    return F.when(valid, F.concat_ws(".", *[o.cast("string") for o in octets]))


def _date(value: Column, key: str, pattern: str = "yyyy-MM-dd") -> Column:
    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(CYCLE_START).cast("date"))
    pair = feistel(F.floor(day / CYCLE_LOW), day % CYCLE_LOW, CYCLE_HIGH, CYCLE_LOW, key, "date")
    moved = F.date_add(F.lit(CYCLE_START).cast("date"), (pair["l"] * CYCLE_LOW + pair["r"]).cast("int"))
    padded = pattern.replace("M/d", "MM/dd").replace("d.M", "dd.MM")
    return F.when(day.isNotNull(), F.when(F.length(value) == 10, F.date_format(moved, padded)).otherwise(F.date_format(moved, pattern)))


def _social(value: Column, key: str) -> Column:
    """Areas 001-899 without 666, groups 01-99, serials 0001-9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    pair = feistel(area - 1 - (area > 666).cast("long"), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "social")
    new_area = pair["l"] + 1 + (pair["l"] >= 665).cast("long")
    parts = (F.lpad(new_area.cast("string"), 3, "0"), F.lpad((F.floor(pair["r"] / 9999) + 1).cast("string"), 2, "0"),
             F.lpad((pair["r"] % 9999 + 1).cast("string"), 4, "0"))
    return F.when(valid, F.concat_ws("-", *parts))


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the national number is permuted within its length, however it is grouped."""
    code = F.regexp_extract(value, COUNTRY_CODE, 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _refill(rest, _permute_digits(_digits(rest), key, "phone")))


def _email(value: Column, key: str) -> Column:
    """The name before the @: letters move within a-z or A-Z, digits within 0-9; each half steers the other."""
    name = F.substring_index(value, "@", 1)
    middle = F.ceil(F.length(name) / 2).cast("int")

    def shifted(half: Column, other: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), i.cast("string"), other), 256)

        def move(c: Column, k: Column) -> Column:
            step = F.conv(F.substring(stream, k * 2 + 1, F.lit(2)), 16, 10).cast("int")
            within = lambda first, n: F.char((F.lit(ord(first)) + F.pmod(F.ascii(c) - ord(first) + step, F.lit(n))).cast("long"))
            return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                    .when(c.between("A", "Z"), within("A", 26)).otherwise(c))

        return F.array_join(F.transform(F.split(half, ""), move), "")

    def mix(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, shifted(s["l"], s["r"], i)).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise(shifted(s["r"], s["l"], i)).alias("r"))

    start = F.struct(F.substring(name, F.lit(1), middle).alias("l"), F.substring(name, middle + 1, F.length(name)).alias("r"))
    return F.aggregate(_rounds(), start, mix,
                       lambda s: F.concat(s["l"], s["r"], F.substring(value, F.length(name) + 1, F.length(value))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate, or NULL if it is no valid value of its format."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(IPV4), _ipv4(value, key))
        .when(whole(OTHER_DATE) & F.contains(value, F.lit("/")), _date(value, key, "M/d/yyyy"))
        .when(whole(OTHER_DATE), _date(value, key, "d.M.yyyy"))
        .when(whole(PHONE), _phone(value, key))
        .when(whole(SOCIAL), _social(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with every valid personal value in ``text`` replaced, and the number of replacements."""
    old, helper = docs[text], "_found"
    while helper in docs.columns:
        helper += "_"
    found = F.regexp_extract_all(old, F.lit(CANDIDATE), F.lit(0))
    new = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    # The text between the values, each piece followed by its value's pseudonym.
    pieces = F.zip_with(F.split(old, CANDIDATE, -1), F.col(helper),
                        lambda gap, v: F.concat(gap, F.coalesce(v["new"], v["old"], F.lit(""))))
    replaced = F.size(F.filter(helper, lambda v: v["new"].isNotNull()))
    some = F.coalesce(F.size(helper) > 0, F.lit(False))
    return (
        docs.withColumn(helper, F.when(old.rlike(HINT), new))
        .withColumns({text: F.when(some, F.array_join(pieces, "")).otherwise(old), count: F.when(some, replaced).otherwise(0)})
        .drop(helper)
    )
