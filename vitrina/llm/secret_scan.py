"""Secrets in texts: patterns that stand alone, and weak parts that only count together.

Assigned passwords, access key ids and long hexadecimal strings are reported wherever they
stand. A random-looking word, or a user name, is no finding by itself. It is reported when
its complement stands within the same scope: a secret with an identifier or an endpoint, an
identifier with a secret. Parts and complements meet in an interval join on the document
and a stretch of the scope's length. Findings of one pattern never overlap, so a stretch
holds few of them and no document or stretch can grow hot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import ROW, TEXT, packed, unpacked
from vitrina.session import cut_lineage


class Kind(NamedTuple):
    """A pattern, its part in a credential, and whether it counts without a complement."""

    name: str
    part: str
    pattern: str
    alone: bool
    #: Characters that the match, or its second group, must have.
    least: int = 0
    group: int = 0
    #: What the match must hold besides.
    holds: Sequence[str] = ()


KINDS = [
    Kind("assign", "secret",
         r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 6, 2),
    Kind("access", "identifier", "AKIA[A-Z0-9]{16,}", True),
    Kind("hex", "secret", "[0-9a-f]{24,}", True),
    Kind("key", "secret", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", False, holds=("[0-9]", "[A-Z]", "[a-z]")),
    Kind("login", "identifier",
         r"""(?i)(?<![a-z])(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[a-z0-9._@-]{3,}""", False),
    Kind("endpoint", "endpoint", r"""(?<![a-z])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", False),
]
#: Parts that make a part of the first kind worth reporting.
COMPLEMENTS = {"secret": ["identifier", "endpoint"], "identifier": ["secret"], "endpoint": []}
_SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Matches that are placed together. Lists are copied as they grow, so a text's many matches
#: are put together in runs of this length first.
RUN = 300


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated a single time."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """The array ``items`` cut into arrays of ``RUN`` items."""
    return _once(items, lambda whole: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.size(whole) / RUN).cast("int") - 1, F.lit(0))),
        lambda n: F.slice(whole, n * RUN + 1, RUN)))


def spans_of(text: Column, number: int) -> Column:
    """Places in ``text``, in code points, of the kind's matches: leftmost first, none overlapping.

    The text between the matches gives their places.
    """
    kind = KINDS[number]
    pattern = F.lit(kind.pattern)
    between = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(kind.group)) if kind.group else found
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + F.length(match["before"])
        end = begin + F.length(match["found"])
        good = F.length(match["checked"]) >= kind.least
        for needed in kind.holds:
            good = good & match["found"].rlike(needed)
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    matches = F.zip_with(F.slice(between, 1, F.size(found)), F.arrays_zip(found.alias("found"), checked.alias("checked")),
                         lambda before, m: F.struct(before.alias("before"), m["found"].alias("found"),
                                                    m["checked"].alias("checked")))

    def join(done: Column, run: Column) -> Column:
        moved = F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + done["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + done["at"]).alias("end")))
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["spans"], moved).alias("spans"))

    runs = F.transform(_runs(matches), lambda run: F.aggregate(run, start, add))
    return F.when(text.rlike(kind.pattern), F.aggregate(runs, start, join, lambda s: s["spans"])).otherwise(
        F.array().cast(_SPANS))


def _numbers(alone: bool) -> list[int]:
    return [n for n, kind in enumerate(KINDS) if kind.alone is alone]


def find_secrets(docs: DataFrame, carry: Sequence[str] | None = None, text: str = "text",
                 scope: int = 200) -> DataFrame:
    """Secrets of every text, one output row per input row.

    Returns the carried columns (all by default), ``base`` and ``secrets``: arrays of
    (``start``, ``kind``, ``end``) sorted by start and kind, in code points with the end
    exclusive; ``kind`` is a place in ``KINDS``. ``base`` holds the kinds that count alone,
    ``secrets`` the weak ones too that have a complement at most ``scope`` code points away.
    Null texts count as empty and have none. Repeated rows are scanned each for itself.
    """
    carry = list(docs.columns if carry is None else carry)
    spans = lambda alone: F.concat(*[spans_of(F.col(TEXT), n) for n in _numbers(alone)])
    # Written once: the texts are scanned a single time, and the row numbers are fixed.
    scanned = cut_lineage(packed(docs, text, carry).select(
        ROW, F.array_sort(spans(True)).alias("base"), spans(False).alias("weak"),
        F.monotonically_increasing_id().alias("row_id")))

    parts = F.array(*[F.lit(kind.part) for kind in KINDS])
    loose = scanned.where(F.size("weak") > 0)
    found = loose.select("row_id", F.explode(F.concat("base", "weak")).alias("s")).select(
        "row_id", "s", F.element_at(parts, F.col("s.kind") + 1).alias("part"))
    # A long match lies in many stretches; its complement looks for either end.
    cell = lambda place: F.floor(place / (2 * scope))
    complements = found.select(
        F.col("row_id").alias("c_row"), F.col("s").alias("c"), F.col("part").alias("c_part"),
        F.explode(F.sequence(cell(F.greatest(F.col("s.start") - scope, F.lit(0))), cell(F.col("s.end") + scope))).alias("c_cell"))
    completes = F.lit(False)
    for part, others in COMPLEMENTS.items():
        completes = completes | ((F.col("part") == part) & F.col("c_part").isin(others))
    weak = found.where(F.col("s.kind").isin(_numbers(False))).withColumn("cell", F.explode(F.array_distinct(
        F.array(cell(F.col("s.start")), cell(F.col("s.end"))))))
    linked = weak.join(complements, (F.col("row_id") == F.col("c_row")) & (F.col("cell") == F.col("c_cell")) & completes
                       & (F.col("c.start") <= F.col("s.end") + scope) & (F.col("s.start") <= F.col("c.end") + scope)
                       & ((F.col("c.start") >= F.col("s.end")) | (F.col("s.start") >= F.col("c.end"))), "left_semi")
    added = linked.groupBy("row_id").agg(F.collect_set("s").alias("added"))

    plain = scanned.where(F.size("weak") == 0).select(ROW, "base", F.col("base").alias("secrets"))
    joined = loose.join(added, "row_id", "left").select(
        ROW, "base", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(_SPANS)))).alias("secrets"))
    return unpacked(plain.union(joined), carry, ["base", "secrets"])


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch that sorted ``spans`` cover replaced by one ``mask``."""
    def cover(stretch: Column, begin: Column) -> Callable[[Column, Column], Column]:
        def step(done: Column, span: Column) -> Column:
            before = F.substring(stretch, done["at"] - begin + 1, span["start"] - done["at"])
            return (F.when(span["end"] <= done["at"], done)
                    .when(span["start"] < done["at"], F.struct(span["end"].alias("at"), done["out"].alias("out")))
                    .otherwise(F.struct(span["end"].alias("at"), F.concat(done["out"], before, F.lit(mask)).alias("out"))))
        return step

    def cover_run(done: Column, run: Column) -> Column:
        # Only the stretch of the text that the run lies in is looked at for each of its spans.
        stretch = F.substring(text, done["at"] + 1, F.greatest(F.array_max(F.transform(run, lambda s: s["start"])) - done["at"], F.lit(0)))
        begun = F.struct(stretch.alias("stretch"), done["at"].alias("begin"), run.alias("run"))
        covered = _once(begun, lambda b: F.aggregate(
            b["run"], F.struct(b["begin"].alias("at"), F.lit("").alias("out")), cover(b["stretch"], b["begin"])))
        return _once(covered, lambda c: F.struct(c["at"].alias("at"), F.concat(done["parts"], F.array(c["out"])).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rebuilt = F.aggregate(_runs(spans), start, cover_run,
                          lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def mask_secrets(docs: DataFrame, text: str = "text", scope: int = 200) -> DataFrame:
    """``docs`` with the secrets in their texts masked; rows and other columns are unchanged."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`").alias(c) for c in docs.columns]).alias("doc"))
    found = find_secrets(whole.select("doc", F.col("doc").getField(text).alias("body")), ["doc"], "body", scope)
    doc = F.col("doc")
    return found.select(*[masked(doc.getField(c), F.col("secrets")).alias(c) if c == text else doc.getField(c).alias(c)
                          for c in docs.columns])
