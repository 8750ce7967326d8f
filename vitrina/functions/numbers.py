"""Numeric text parsing and money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional '.' fraction, optional exponent.
# Surrounding white space is allowed and ignored.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# Its sign, whole digits, fraction without trailing zeros, and exponent.
_PARTS = r"^([+-]?)0*([0-9]*)(?:\.([0-9]*?)0*)?(?:[eE]([+-]?[0-9]+))?$"
_WHITE_SPACE = " \t\n\x0b\f\r"
# Digits that are multiplied at once when a number is too long for one decimal.
_LIMB = 8


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a readable decimal number (never null)."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def text_to_double(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE)).try_cast("double")


def text_to_quantity(text: Column) -> Column:
    """A decimal text as an exact number with six decimals, for sums that must come out even."""
    return F.btrim(text, F.lit(_WHITE_SPACE)).cast("decimal(28,6)")


def _then(value: Column, step) -> Column:
    """``step(value)``, with ``value`` evaluated once however often the step uses it."""
    return F.transform(F.array(value), step)[0]


def _long_product(a: Column, b: Column) -> Column:
    """The product of two texts of digits of any length, as in long multiplication."""
    def limbs(text: Column) -> Column:  # the last digits come first
        count = F.ceil(F.length(text) / _LIMB).cast("int")
        return F.transform(F.sequence(count - 1, F.lit(0)), lambda i: F.substring(
            F.lpad(text, count * _LIMB, F.lit("0")), i * _LIMB + 1, F.lit(_LIMB)).cast("long"))

    def multiply(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        column = lambda k: F.aggregate(F.sequence(F.greatest(k - F.size(y) + 1, F.lit(0)), F.least(k, F.size(x) - 1)),
                                       F.lit(0).cast("long"), lambda total, i: total + F.get(x, i) * F.get(y, k - i))
        carried = lambda s, total: F.struct(
            F.concat(F.lpad(((s["carry"] + total) % 10 ** _LIMB).cast("string"), _LIMB, "0"), s["text"]).alias("text"),
            F.floor((s["carry"] + total) / F.lit(10 ** _LIMB).cast("decimal(20,0)")).cast("long").alias("carry"))
        return F.aggregate(F.transform(F.sequence(F.lit(0), F.size(x) + F.size(y) - 2), column),
                           F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("carry")), carried,
                           lambda s: F.concat(s["carry"].cast("string"), s["text"]))

    return _then(F.struct(limbs(a).alias("x"), limbs(b).alias("y")), multiply)


def exact_amount(quantity: Column, price: Column) -> Column:
    """The product of two decimal texts, rounded once, half-up, to cents (``decimal(18,2)``).

    The digits are multiplied as whole numbers, however many there are, and the decimal
    point is placed afterwards. Null when a text is unreadable or the amount has more than
    16 digits before the point.
    """
    def parts(text: Column) -> Column:
        part = lambda n: F.regexp_extract(F.btrim(text, F.lit(_WHITE_SPACE)), _PARTS, n)
        # An exponent that fits no integer moves the point far beyond any amount.
        far = F.when(part(4) == "", 0).when(part(4).startswith("-"), -1_000_000).otherwise(1_000_000)
        exponent = F.greatest(F.least(F.coalesce(part(4).try_cast("int"), far), F.lit(1_000_000)), F.lit(-1_000_000))
        return F.struct((part(1) == "-").alias("minus"), F.concat(F.lit("0"), part(2), part(3)).alias("digits"),
                        (F.length(part(3)) - exponent).alias("places"))

    def multiply(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        short = F.greatest(F.length(a["digits"]), F.length(b["digits"])) <= 19
        whole = lambda number: number["digits"].try_cast("decimal(18,0)")
        product = F.when(short, (whole(a) * whole(b)).cast("string")).otherwise(_long_product(a["digits"], b["digits"]))
        return F.struct(F.ltrim(product, F.lit("0")).alias("digits"), (a["minus"] != b["minus"]).alias("minus"),
                        (a["places"] + b["places"] - 2).alias("dropped"))

    def money(m: Column) -> Column:
        digits, dropped = m["digits"], m["dropped"]
        kept = F.length(digits) - dropped  # digits of the cents, those of the whole amount included
        cents = (F.when((digits == "") | (kept < 0), F.lit(0).cast("decimal(18,0)"))
                 .when(kept > 18, None)
                 .when(dropped <= 0, F.concat(digits, F.repeat(F.lit("0"), -dropped)).try_cast("decimal(18,0)"))
                 .otherwise(F.concat(F.lit("0"), F.left(digits, kept)).try_cast("decimal(18,0)")
                            + (F.substring(digits, kept + 1, F.lit(1)) >= "5").cast("int")))
        return (F.when(m["minus"], -cents).otherwise(cents) * F.lit("0.01").cast("decimal(3,2)")).try_cast("decimal(18,2)")

    amount = _then(_then(F.struct(parts(quantity).alias("a"), parts(price).alias("b")), multiply), money)
    return F.when(is_decimal_text(quantity) & is_decimal_text(price), amount)


def money_text(amount: Column, prefix: str = "Q") -> Column:
    """Money as text: prefix, the amount rounded half-up to cents, no grouping."""
    cents = F.round(amount, 2).cast("decimal(38,2)")
    return F.concat(F.lit(prefix), cents.cast("string"))
