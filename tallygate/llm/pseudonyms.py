"""Format-preserving pseudonyms for personal numbers, dates and addresses, by a keyed Feistel permutation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.text import let

ROUNDS = 8
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# What is looked for, in this order; a match must also pass its check in ``_pseudonym``.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3}[ .-]?\d{3,4}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "date": r"(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d",
    "secret": r"(?=[a-f0-9]*\d)[a-f0-9]{32,128}",
    "card": r"\d(?:[ -]?\d){12,18}",
}
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy")
BEFORE, AFTER = "(?<![A-Za-z0-9])", "(?![A-Za-z0-9])"
ANY = f"{BEFORE}(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + f"){AFTER}"
NO_CARD = f"{BEFORE}(?:" + "|".join(f"(?:{p})" for kind, p in PATTERNS.items() if kind != "card")
# The usual ways to print a card number: in one piece, in fours, or as 4-6-5 and 4-6-4.
CARD_GROUPS = r"^(?:\d+|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{1,3})?|\d{4}([ -])\d{6}\2\d{4,5})$"


def permute(places: Column, key: Column) -> Column:
    """Permute the numbers of ``places``, an array of (value, radix) with 0 <= value < radix.

    In each round, one half of the places is shifted by a keyed SHA-256 of the other half, each place
    modulo its radix.  So the result has the same radixes, and different inputs have different results.
    Places of radix 1 never change; a single other place is shifted by the key alone.
    """

    def turn(all_places: Column, number: Column) -> Column:
        moves = lambda i: (i % 2) == (number % 2)
        rest = F.array_join(F.transform(
            F.filter(all_places, lambda p, i: ~moves(i)), lambda p: p.value.cast("string")
        ), ",")
        shift = lambda i, r: F.conv(F.substring(F.sha2(F.concat_ws("|", key, number, i, r), 256), 1, 12), 16, 10).cast("long")
        return let(rest, lambda r: F.transform(all_places, lambda p, i: F.when(moves(i), F.struct(
            ((p.value + shift(i, r)) % p.radix).alias("value"), p.radix.alias("radix")
        )).otherwise(p)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), places, turn)


def _place(value: Column, radix: Column | int) -> Column:
    radix = radix if isinstance(radix, Column) else F.lit(radix)
    return F.struct(value.cast("long").alias("value"), radix.cast("long").alias("radix"))


def permute_text(text: Column, alphabets: list[str], key: Column) -> Column:
    """Permute the characters of ``text`` that are in an alphabet, each within its own; others stay."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    alphabet = lambda c: F.coalesce(*[F.when(F.instr(F.lit(a), c) > 0, F.lit(a)) for a in alphabets], c)
    places = F.transform(chars, lambda c: let(alphabet(c), lambda a: _place(F.instr(a, c) - 1, F.length(a))))
    written = lambda c, p: F.substring(alphabet(c), (p.value + 1).cast("int"), F.lit(1))
    return F.array_join(F.zip_with(chars, permute(places, key), written), "")


def _plain(number: Column) -> Column:
    return F.regexp_replace(number, "[ -]", "")


def _card_numbers(text: Column) -> Column:
    """Every stretch of whole digit groups that passes the Luhn check, whatever numbers stand beside it."""
    starts = F.regexp_extract_all(text, F.lit(f"{BEFORE}(?=({PATTERNS['card']}){AFTER})"), F.lit(1))
    heads = lambda s: F.filter(
        F.transform(F.sequence(F.lit(13), F.length(s)), lambda n: F.when(
            F.substring(s, n, F.lit(2)).rlike(r"^\d(?:[ -]|$)"), F.substring(s, F.lit(1), n)
        )),
        lambda x: (F.length(_plain(x)) >= 13) & F.call_function("luhn_check", _plain(x)),
    )
    return F.array_distinct(F.flatten(F.transform(starts, heads)))


def _personal_values(text: Column) -> Column:
    """The pattern ``ANY`` with the card numbers of this text in place of the general one.

    Longer numbers come first.  One in unusual groups gives way to a usual one that begins inside it, since a
    number beside a card can pass the check together with a part of it by chance.
    """

    def pattern(numbers: Column) -> Column:
        usual = F.array_join(F.filter(numbers, lambda x: x.rlike(CARD_GROUPS)), "|")
        inside = lambda x, u: F.concat(
            F.lit(r"(?!\d(?:[ -]?\d){0,"), (F.length(_plain(x)) - 2).cast("string"), F.lit("}[ -](?:"), u, F.lit(f"){AFTER})"), x
        )
        choice = lambda u: F.transform(numbers, lambda x: F.when(x.rlike(CARD_GROUPS) | (u == ""), x).otherwise(inside(x, u)))
        return F.concat(F.lit(NO_CARD), F.when(F.size(numbers) > 0, F.concat(F.lit("|"), F.array_join(let(usual, choice), "|"))).otherwise(""), F.lit(f"){AFTER}"))

    longest_first = lambda a, b: F.length(b) - F.length(a)
    return let(F.array_sort(_card_numbers(text), longest_first), pattern)


def _card(number: Column, key: Column) -> Column:
    """Permute all digits but the last, and set that one so that the Luhn check holds again."""
    body = permute_text(F.substring(number, F.lit(1), F.length(number) - 1), [DIGITS], key)
    closed = lambda b: F.get(F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), lambda x: F.call_function("luhn_check", _plain(x))
    ), 0)
    return F.when(F.call_function("luhn_check", _plain(number)), let(body, closed)).otherwise(number)


def _date(text: Column, key: Column) -> Column:
    """Permute the day within its block of 73,000 days (1900-01-01 to 2099-11-12 is one); no real date, no change."""

    def in_format(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(text, F.lit(form)), F.lit("1900-01-01").cast("date"))
        places = lambda d: F.array(_place(F.floor(d % 73000 / 292), 250), _place(d % 292, 292))
        moved = lambda d: let(permute(places(d - d % 292 + (d % 73000) % 292), key), lambda p: (
            d - d % 73000 + F.get(p, 0).value * 292 + F.get(p, 1).value
        ).cast("int"))
        return let(day, lambda d: F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), moved(d)), form))

    return F.coalesce(*[F.when(text.rlike(shape), in_format(form)) for shape, form in zip((r"^\d{4}-", r"^\d\d\.", r"^\d\d/"), DATE_FORMATS)], text)


def _pseudonym(found: Column, key: str) -> Column:
    """(kind, value) of one match: the first kind whose whole pattern it fits."""
    own = {kind: F.lit(f"{key}|{kind}") for kind in PATTERNS}
    local, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    prefix = F.regexp_extract(found, r"^\+\d{1,3}?(?=\D|\d{9,})", 0)
    octets = F.transform(F.split(found, r"\."), lambda x: _place(x, 256))
    alphabets = [DIGITS, LETTERS, LETTERS.upper()]
    made = {
        "email": F.concat(permute_text(local, alphabets, own["email"]), F.lit("@"), domain),
        "phone": F.concat(prefix, permute_text(F.substring(found, F.length(prefix) + 1, F.length(found)), [DIGITS], own["phone"])),
        "ip": F.array_join(F.transform(permute(octets, own["ip"]), lambda p: p.value.cast("string")), "."),
        "date": _date(found, own["date"]),
        "secret": permute_text(found, [DIGITS + "abcdef"], own["secret"]),
        "card": _card(found, own["card"]),
    }
    chosen = None
    for kind, value in made.items():
        hit, row = found.rlike(f"^(?:{PATTERNS[kind]})$"), F.struct(F.lit(kind).alias("kind"), value.alias("value"))
        chosen = F.when(hit, row) if chosen is None else chosen.when(hit, row)
    return chosen


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text`` by pseudonyms of the same format.

    Found are e-mail addresses (the part before @ changes), international phone numbers (the country code
    stays), IPv4 addresses, dates from 1900 to 2099 that exist, hexadecimal secrets of 32 to 128 digits, and card
    numbers that pass the Luhn check (and still do), also between other numbers.  A value always becomes the same pseudonym under one
    ``key``, in every document, so links survive; whoever has the key can undo it.  Everything else in the
    text stays as it is.  A null text stays null.

    Returns doc_id, text and n_replaced, the number of values that were changed.
    """
    parts = lambda pattern: F.struct(
        F.split("text", pattern).alias("pieces"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: F.struct(
            m.alias("old"), _pseudonym(m, key).value.alias("new")
        )).alias("found"),
    )
    joined = lambda p: F.struct(
        F.array_join(F.zip_with(
            p.pieces, F.transform(p.found, lambda m: m.new), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))
        ), "").alias("text"),
        F.size(F.filter(p.found, lambda m: m.old != m.new)).cast("long").alias("n_replaced"),
    )
    untouched = F.struct(F.col("text"), F.lit(0).cast("long").alias("n_replaced"))
    done = F.when(F.col("text").rlike(ANY), let(let(_personal_values(F.col("text")), parts), joined)).otherwise(untouched)
    return documents.select("doc_id", done.alias("done")).select("doc_id", "done.*")
