"""Rows made up for the tests: nulls, blanks, repeated rows, ties, long and unusual texts."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, slot string, _key string"
PLAIN = "the quick brown fox jumps over the lazy dog and runs back home to rest"


def texts():
    return [None, "", "   ", "\n\n\t", "a", "a ", "  a  b ", PLAIN, PLAIN, PLAIN.upper(), "▁x▁ ▁", "日本語 のテキスト",
            "tab\there\vand\fthere\r\n", "😀 é ñ <s> <|endoftext|> </s>", "x" * 5000, "word " * 4000,
            "a\x00b", "\n".join([PLAIN, PLAIN, "", PLAIN + "."])]


def documents(spark, more=()):
    rows = [(i, t, None if i % 5 == 0 else "en", "s", None, "k", "s", "y") for i, t in enumerate([*texts(), *more])]
    rows += [rows[7], rows[0], (None, PLAIN, "en", "s", 1, "k", "s", "y"), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
