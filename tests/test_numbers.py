import decimal
import random

from pyspark.sql import functions as F

from vitrina.functions.numbers import exact_amount


def by_hand(quantity, price):
    with decimal.localcontext(decimal.Context(prec=400, Emax=10**7, Emin=-10**7)) as context:
        amount = decimal.Decimal(quantity.strip()) * decimal.Decimal(price.strip())
        if amount and amount.adjusted() > 20:
            return None
        cents = amount.quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP, context)
    return cents if abs(cents) < 10 ** 16 else None


def number(rng):
    digits = lambda most: "".join(rng.choice("0123456789") for _ in range(rng.randint(1, most)))
    most = rng.choice([2, 6, 15, 30, 60])
    text = rng.choice(["", "", "-", "+"]) + digits(most) + rng.choice(["", "." + digits(most), ".5", ".005", ".00499999999999999999999"])
    text += rng.choice(["", "", "", "e3", "E-4", "e-30", "e+12"])
    return rng.choice(["", " ", "\t", "\r\n"]) + text + rng.choice(["", " ", "\t", "\n", "\f"])


def test_amounts_equal_decimal_arithmetic(spark):
    rng = random.Random(11)
    pairs = [("\t12", "3.50"), ("1.00499999999999999999", "1"), ("1.005", "1"), ("-0.005", "1"), ("9999999999999999.994", "1"),
             ("9999999999999999.995", "1"), ("0.5", "0.01"), ("-0.4", "0.01")]
    pairs += [(number(rng), number(rng)) for _ in range(3000)]
    got = spark.createDataFrame(pairs, "q string, p string").select("q", "p", exact_amount(F.col("q"), F.col("p")).alias("a")).collect()
    for r in got:
        assert r["a"] == by_hand(r["q"], r["p"]), (r["q"], r["p"])


def test_exponents_beyond_any_amount(spark):
    rows = spark.createDataFrame([("0", "1e99999999999"), ("1e-99999999999", "5"), ("1", "1e99999999999")], "q string, p string")
    assert [r[0] for r in rows.coalesce(1).select(exact_amount(F.col("q"), F.col("p"))).collect()] == [0, 0, None]


def test_unreadable_numbers_have_no_amount(spark):
    rows = spark.createDataFrame([("diez", "1"), ("1", "12,5"), (None, "1"), ("", "1"), ("1", "N/A"), (" 1", "2")], "q string, p string")
    assert {r[0] for r in rows.select(exact_amount(F.col("q"), F.col("p"))).collect()} == {None}
