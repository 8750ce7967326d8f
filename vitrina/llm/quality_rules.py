"""Rules that reject low-quality texts, with cutoffs whose false rejections are bounded.

Every rule rejects a text whose measure lies above a cutoff. Labelled documents that no
cutoff was fitted to tell, for each stratum, how many good ones a cutoff would reject. From
the loosest cutoff on, the exact binomial test must show that at most a given share of the
good ones is rejected; the first cutoff that fails ends the sequence. Testing in that fixed
order needs no correction within a rule, and the error level is divided among all rules and
strata. The share is divided among the rules of a stratum, so that it also bounds what they
reject together. Of the cutoffs that pass, the one that best tells low quality from high is used. A
rule without a passing cutoff in a stratum rejects nothing there.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import KEY, TEXT, col
from vitrina.session import cut_lineage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
_WHITE = " \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

#: Measures of the rules, each a share that grows as quality falls.
MEASURES = {
    "symbols": "n_symbols / n_words",
    "repeats": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_marks / n_words",
}
#: Cutoffs that are tried for every measure, from the loosest.
CUTOFFS = [n / 50 for n in range(50, 0, -1)]


def text_counts_of(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text. Words are runs without ASCII white space."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = 0
    if len(times) < len(windows):
        covered = 0  # words before this place are counted
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return (len(words), len(text) - sum(map(text.count, _WHITE)), len(raw) - len(raw.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(raw) - len(raw.translate(None, _CAPITALS)),
            text.count("!"))


def text_counts(text: Column) -> Column:
    """The ``COUNTS`` of each text as a struct; null counts as empty."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        columns = zip(*map(text_counts_of, (t or "" for t in texts.to_pylist())))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or
                                          [pa.array([], pa.int64()) for _ in COUNTS], names=COUNTS)

    return count(F.coalesce(text, F.lit("")))


class Cutoff(NamedTuple):
    """Texts of ``stratum`` whose ``measure`` is above ``cutoff`` are rejected."""

    stratum: str
    measure: str
    cutoff: float


def at_most(hits: int, trials: int, share: float, level: float) -> bool:
    """Whether ``hits`` of ``trials`` prove, at error ``level``, a true share of at most ``share``.

    This is the exact (Clopper-Pearson) upper bound: so few hits must be improbable at ``share``.
    """
    tail = sum(math.exp(math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                        + k * math.log(share) + (trials - k) * math.log1p(-share)) for k in range(hits + 1))
    return trials > 0 and tail <= level


def choose_cutoffs(above: dict[tuple[str, str, bool], Counter], max_false_share: float,
                   error_level: float) -> list[Cutoff]:
    """The cutoff of each stratum and measure, where one passes.

    Those of a stratum together reject at most ``max_false_share`` of its good texts.
    ``above`` counts the labelled texts of a (stratum, measure, good) by the number of
    ``CUTOFFS``, from the strictest, that lie below their measure.
    """
    chosen = []
    rules = {key[:2] for key in above}
    in_stratum = Counter(stratum for stratum, _ in rules)
    for stratum, measure in sorted(rules):
        good, bad = (above.get((stratum, measure, g), Counter()) for g in (True, False))
        n_good, n_bad = good.total(), bad.total()
        passing = []
        for place, cutoff in enumerate(CUTOFFS):
            least = len(CUTOFFS) - place
            wrong = sum(n for k, n in good.items() if k >= least)
            if not at_most(wrong, n_good, max_false_share / in_stratum[stratum], error_level / len(rules)):
                break
            right = sum(n for k, n in bad.items() if k >= least)
            passing.append((right / max(n_bad, 1) - wrong / n_good, cutoff))
        gain = max(passing, default=(0, 0))[0]
        if gain > 0:
            equal = [cutoff for g, cutoff in passing if g == gain]
            chosen.append(Cutoff(stratum, measure, equal[len(equal) // 2]))
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  stratum: str = "lang", max_false_share: float = 0.02, error_level: float = 0.05,
                  min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Counts and verdict for every document, one output row per input row.

    Returns ``key``, the ``COUNTS``, ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeated`` of them in repeated three-word windows) and ``kept``, false
    also where a rule rejects. ``labels`` holds ``key`` and ``quality`` (1 is good). In each
    stratum the rules together reject at most ``max_false_share`` of the good documents; all these
    bounds hold together with probability 1 - ``error_level``. Null texts count as empty and
    fail; null strata form one of their own; a stratum without enough labels has only the
    base rules. Repeated labels of a document count once and contradictory ones not at all.
    """
    counted = cut_lineage(docs.select(col(key).alias(KEY), F.coalesce(col(stratum).cast("string"), F.lit("")).alias("stratum"),
                                      text_counts(col(text)).alias("c")).select(KEY, "stratum", "c.*"))
    base_failed = ((F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
    measures = {m: F.coalesce(F.expr(f"try_divide({', '.join(e.split(' / '))})"), F.lit(0.0)) for m, e in MEASURES.items()}

    sure = (labels.select(col(key).alias(KEY), "quality").where("quality is not null").groupBy(KEY)
            .agg(F.min("quality").alias("lo"), F.max("quality").alias("hi")).where("lo = hi")
            .select(KEY, (F.col("lo") == 1).alias("good")))
    held_out = counted.where(~base_failed).join(sure, KEY)
    places = F.array(*[F.struct(F.lit(m).alias("measure"),
                                F.least(F.ceil(v * 50) - 1, F.lit(len(CUTOFFS))).alias("place")) for m, v in measures.items()])
    # Strata times measures times cutoffs rows, however many documents there are.
    rows = (held_out.select("stratum", "good", F.explode(places).alias("p"))
            .groupBy("stratum", "p.measure", "good", "p.place").count().collect())
    above: dict[tuple[str, str, bool], Counter] = {}
    for s, measure, good, place, n in rows:
        above.setdefault((s, measure, good), Counter())[max(place, 0)] += n
    rejected = F.lit(False)
    for rule in choose_cutoffs(above, max_false_share, error_level):
        rejected = rejected | ((F.col("stratum") == rule.stratum) & (measures[rule.measure] > rule.cutoff))
    return counted.select(F.col(KEY).alias(key), *COUNTS, base_failed.alias("base_failed"),
                          (~base_failed & ~rejected).alias("kept"))
