"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A keyed Feistel network permutes each value within its own format: a digit stays a
digit, a letter a letter of the same case, separators stay where they are. Equal
values get equal pseudonyms in all documents, and different ones stay apart. What
is valid stays valid: card numbers keep a right check digit, network addresses
their range, and dates exist.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31: 17 x 4297, the two sides of the permutation of dates.
FIRST_DAY, YEARS_LEFT, DAYS_RIGHT = "1900-01-01", 17, 4297

_START, _END = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_YEAR, _MONTH, _DAY = r"(?:19|20)[0-9]{2}", r"(?:0?[1-9]|1[0-2])", r"(?:0?[1-9]|[12][0-9]|3[01])"
# A host is one run of characters: a repeated group could exhaust the stack on a long one.
EMAIL = rf"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}{_END}"
SECRET = rf"{_START}(?:[0-9a-f]{{32,64}}|[0-9A-F]{{32,64}}){_END}"
DATE = (rf"(?<![0-9A-Za-z-])(?:{_YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])|{_DAY}\.{_MONTH}\.{_YEAR}"
        rf"|{_DAY}/{_DAY}/{_YEAR})(?![0-9A-Za-z-])")
NETWORK = rf"(?<![0-9A-Za-z.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9A-Za-z])"
ABROAD = rf"(?<![0-9A-Za-z+])\+(?:[ ().-]{{0,2}}[0-9]){{8,15}}{_END}"
CARD = rf"{_START}(?:[0-9]{{13,19}}|(?:[0-9]{{4}}[ -]){{4}}[0-9]{{1,3}}|(?:[0-9]{{4}}[ -]){{3}}[0-9]{{1,4}}){_END}"
SOCIAL = rf"{_START}(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{_END}"
AT_HOME = rf"{_START}(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{_END}"
#: The kinds of personal values, in the order in which they are looked for.
KINDS = {"email": (EMAIL,), "secret": (SECRET,), "date": (DATE,), "ip": (NETWORK,), "card": (CARD,), "ssn": (SOCIAL,),
         "phone": (ABROAD, AT_HOME)}


def _bytes(key: str, *parts: Column) -> Column:
    """A keyed hash of the parts as hex."""
    return F.sha2(F.concat_ws("\x00", F.lit(key), *parts), 256)


def _number(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 2**24 - 1 from the hash, by position."""
    return F.conv(F.substr(digest, F.lit(1) + (F.lit(at) if isinstance(at, int) else at) % 58, F.lit(6)), 16, 10).cast("int")


def _bound(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often `use` needs it."""
    return F.transform(F.array(value), use)[0]


def _shifted(text: Column, digest: Column, letters: Column | int) -> Column:
    """`text` with each digit and letter moved within its class by the hash."""
    def move(c: Column, i: Column) -> Column:
        out = c
        for first, last, base in (("0", "9", 10), ("a", "z", letters), ("A", "Z", letters)):
            moved = F.chr((F.ascii(c) - ord(first) + _number(digest, i)) % base + ord(first))
            out = F.when(c.between(first, last), moved).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permuted(text: Column, key: str, letters: Column | int = 26) -> Column:
    """Feistel permutation of all strings of the format of `text`. `letters` is
    how many letters the format has: 26, or 6 for hexadecimal digits."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))

    def step(s: Column, i: Column) -> Column:  # the sides take turns; each moves by what the other one is
        a, b = s["a"], s["b"]
        odd = i % 2 == 1
        return F.struct(F.when(odd, _shifted(a, _bytes(key, i.cast("string"), b), letters)).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise(_shifted(b, _bytes(key, i.cast("string"), a), letters)).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["a"], s["b"]))


def _renumbered(number: Column, left: Column | int, right: Column | int, key: str) -> Column:
    """Feistel permutation of the numbers from 0 to `left` * `right` - 1."""
    def step(s: Column, i: Column) -> Column:
        a, b = s["a"], s["b"]
        odd = i % 2 == 1

        def by(other: Column) -> Column:
            return _number(_bytes(key, i.cast("string"), other.cast("string")), 0)

        return F.struct(F.when(odd, (a + by(b)) % left).otherwise(a).alias("a"),
                        F.when(odd, b).otherwise((b + by(a)) % right).alias("b"))

    start = F.struct(F.floor(number / right).cast("int").alias("a"), (number % right).cast("int").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * right + s["b"])


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a number whose last digit is the check digit."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.floor(c.cast("int") / 5).cast("int") + c.cast("int") * 2 % 10)), F.lit(0), lambda s, x: s + x) % 10


def _date(value: Column, use) -> Column:
    """`use(days since 1900, format)` for a date, null for what is none. Where day and month
    can be told either way, the day comes first."""
    def known(form: str) -> Column:
        day = F.date_diff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date"))
        return F.when(day.isNotNull(), F.struct(day.alias("day"), F.lit(form).alias("form")))

    return (F.when(value.contains("-"), known("yyyy-MM-dd")).when(value.contains("."), known("d.M.yyyy"))
            .otherwise(F.coalesce(known("d/M/yyyy"), known("M/d/yyyy"))))[use]


def _found(value: Column, kinds: list[str]) -> Column:
    """(kind, part): the personal value in what some pattern found, null if it is none after all.

    A phone number with a plus sign may hold a value of an earlier kind, and a long
    card number a shorter one: then only that part counts.
    """
    def attempt(kind: str, pattern: str) -> Column:
        def checked(part: Column) -> Column:
            right = {"card": _check_sum(F.regexp_replace(part, "[ -]", "")) == 0,
                     "date": _date(part, "day").isNotNull()}.get(kind, F.lit(True))
            return F.when(right, F.struct(F.lit(kind).alias("kind"), part.alias("part")))
        return F.when(value.rlike(pattern), _bound(F.regexp_extract(value, pattern, 1), checked))

    attempts = []
    for kind in kinds:
        inner = "phone" in kinds and kind in ("ip", "card", "ssn")
        attempts.append(attempt(kind, rf"^(?:\+.*?)?({KINDS[kind][0]})(?:[ ().-].*)?$" if inner else
                                f"^({'|'.join(KINDS[kind])})$"))
        if kind == "card":
            attempts.append(attempt(kind, r"^((?:[0-9]{4}[ -]){3}[0-9]{4})[ -][0-9]{1,3}$"))
    return F.coalesce(*attempts)


def _moved_text(kind: Column, part: Column, key: str) -> Column:
    """The pseudonym of a value whose characters are permuted."""
    country = F.regexp_extract(part, r"^(\+[0-9]{1,3}?)(?=[ (.-]|[0-9]{6,}$)", 1)
    octets = F.transform(F.split(part, r"\."), lambda o: F.lower(F.lpad(F.hex(o.try_cast("int")), 2, "0")))
    core = (F.when(kind == "email", F.substring_index(part, "@", 1))  # the host stays
            .when(kind == "ip", F.array_join(octets, ""))
            .when(kind == "card", F.substr(part, F.lit(1), F.length(part) - 1))
            .when(kind == "phone", F.substr(part, F.length(country) + 1)).otherwise(part))

    def finished(made: Column) -> Column:
        last = (10 - _check_sum(F.concat(F.regexp_replace(made, "[ -]", ""), F.lit("0")))) % 10
        return (F.when(kind == "email", F.concat(made, F.lit("@"), F.substring_index(part, "@", -1)))
                .when(kind == "ip", F.concat_ws(".", *(F.conv(F.substr(made, F.lit(i), F.lit(2)), 16, 10) for i in (1, 3, 5, 7))))
                .when(kind == "card", F.concat(made, last.cast("string")))  # with a right check digit
                .when(kind == "phone", F.concat(country, made)).otherwise(made))

    return _bound(permuted(core, key, F.when(kind.isin("ip", "secret"), 6).otherwise(26)), finished)


def _moved_number(kind: Column, part: Column, key: str) -> Column:
    """The pseudonym of a value that is one of a known count: a date, or a social
    security number with one of 898 areas, 99 groups and 9999 serial numbers."""
    social = kind == "ssn"
    area, group, serial = (F.substr(part, F.lit(a), F.lit(n)).try_cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    number = F.when(social, ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * F.lit(9999) + serial - 1).otherwise(
        _date(part, "day"))

    def finished(n: Column) -> Column:
        place = F.floor(n / (99 * 9999)).cast("int") + 1
        written = F.concat_ws("-", *(F.lpad(x.cast("string"), width, "0") for x, width in (
            (place + (place >= 666).cast("int"), 3), (F.floor(n / 9999).cast("int") % 99 + 1, 2), (n % 9999 + 1, 4))))
        date, form = F.date_add(F.lit(FIRST_DAY).cast("date"), n), _date(part, "form")
        # Two digits for days and months, as most dates are written.
        dates = [F.when(form == f, F.date_format(date, f if f[0] == "y" else f.replace("d", "dd").replace("M", "MM")))
                 for f in ("yyyy-MM-dd", "d.M.yyyy", "d/M/yyyy", "M/d/yyyy")]
        return F.when(social, written).otherwise(F.coalesce(*dates))

    return _bound(_renumbered(number, F.when(social, 898 * 99).otherwise(YEARS_LEFT),
                              F.when(social, 9999).otherwise(DAYS_RIGHT), key), finished)


def _replaced(value: Column, kinds: list[str], key: str) -> Column:
    """(kind, text) for what some pattern found; kind is null and the text as it was if it is no personal value."""
    def put_back(found: Column) -> Column:
        kind, part = found["kind"], found["part"]
        made = F.when(kind.isin("ssn", "date"), _moved_number(kind, part, key)).otherwise(_moved_text(kind, part, key))
        return F.struct(kind.alias("kind"), F.when(kind.isNull(), value).otherwise(F.replace(value, part, made)).alias("text"))

    return _bound(_found(value, kinds), put_back)


def pseudonymised(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                  kinds: Iterable[str] = tuple(KINDS)) -> DataFrame:
    """The id, the text with its personal values replaced, and for each of `kinds` how many were.

    Kinds are e-mail addresses, secrets (hexadecimal digests), dates, network
    addresses (`ip`), payment cards, social security numbers (`ssn`) and phone numbers,
    counted as `n_email` and so on. No value touches a further letter or digit.
    What fails its kind's check, such as a card number with a wrong check digit, stays.

    Whoever has `key` can tell which pseudonym belongs to a value; keep it
    secret, and keep it the same where values are to stay linked. A null text
    stays null and has none. Returns one row per row of `docs`.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    kinds = [k for k in KINDS if k in set(kinds)]
    # Most of a text is letters, where only the first two kinds can start.
    numbers = [p for k in kinds for p in KINDS[k] if k not in ("email", "secret")]
    some = "|".join([*(KINDS[k][0] for k in ("email", "secret") if k in kinds),
                     *([rf"(?=[0-9+(])(?:{'|'.join(numbers)})"] if numbers else [])])
    text = F.col(text_col)
    found = F.transform(F.regexp_extract_all(text, F.lit(f"({some})")), lambda v: _replaced(v, kinds, key))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.when(text.rlike(some), _bound(
        found, lambda values: F.struct(
            F.array_join(F.zip_with(F.split(text, some), values, lambda a, b: F.concat(a, F.coalesce(b["text"], F.lit("")))),
                         "").alias("text"),
            F.transform(values, lambda v: v["kind"]).alias("kinds")))).alias("made"))

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("made.kinds", lambda k: k == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    return rows.select(F.col("id").alias(id_col), F.coalesce("made.text", "text").alias("text"), *map(count, kinds))
