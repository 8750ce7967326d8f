import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.odd_rows import PLAIN, documents, empty
from vitrina.llm import lexical_search
from vitrina.llm.lexical_search import Best, Corpus, Items, Rows, grow_tree, rank_documents, terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ITEMS = "item_id long, text string"


def by_hand(docs, items, top):
    """Every document scored for every item."""
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = lambda text: TERM.findall((text or "").translate(small))
    counts = [(key, Counter(split(text))) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    own = defaultdict(set)
    for item, text in items:
        own[item].update(split(text))
    found = set()
    for item, words in own.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in words}
        scores = []
        for key, c in counts:
            m = 100 - 50 + (50 * c.total() * n_docs) // n_terms
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t])
            if score > 0:
                scores.append((-score, key is not None, key))
        for rank, (score, _, key) in enumerate(sorted(scores)[:top], 1):
            found.add((item, rank, key, -score))
    return found


def test_terms_are_those_of_the_pattern():
    text = "Él. X2-y_z ÀB\x7fq 日本 a\tb\x00c'd"
    assert [t.decode() for t in terms(text)] == ["Él", "x2", "y", "z", "Àb", "q", "日本", "a", "b", "c", "d"]


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    docs = documents(spark)
    items = spark.createDataFrame([(1, PLAIN), (1, "word"), (2, "the the FOX"), (3, None), (4, "... !"), (None, "é 日本語"),
                                   (5, "never seen"), (5, "never seen")], ITEMS)
    pairs = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for top in (2, 50):
        got = {tuple(r) for r in rank_documents(docs, items, top=top).collect()}
        assert got == by_hand(pairs, items.collect(), top)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 40)  # several blocks of items
    assert {tuple(r) for r in rank_documents(docs, items).collect()} == by_hand(pairs, items.collect(), 50)


def test_empty_tables(spark):
    none = spark.createDataFrame([], ITEMS)
    assert rank_documents(empty(spark), spark.createDataFrame([(1, "a")], ITEMS)).count() == 0
    found = rank_documents(documents(spark), none)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_pruned_search_loses_nothing(seed):
    """Made-up sparse documents in clusters: far ones are skipped and the hits stay the same."""
    rng = np.random.default_rng(seed)
    size, each = 400, []
    for doc in range(3000):
        area = doc % 4 * 100
        each.append(np.unique(area + rng.zipf(1.5, 30) % 100))
    sizes = np.array([len(p) for p in each])
    places = np.concatenate(each)
    corpus = Corpus(3000, 90_000, np.bincount(places, minlength=size))
    times = rng.integers(1, 5, len(places))
    rows = Rows(np.arange(3000), places, corpus.impact(times, np.repeat(sizes, sizes)), sizes)
    own = [np.unique(rng.integers(0, 4) * 100 + rng.integers(0, 100, 12)) for _ in range(20)]
    items = Items.of(own, corpus.weights())
    best = Best(items, size, 10)
    best.search(grow_tree(rows, items, np.sqrt(corpus.weights())), list(range(3000)))
    for item, wanted in enumerate(own):
        dense = np.zeros(size, np.int64)
        dense[wanted] = corpus.weights()[wanted]
        scores = np.add.reduceat(rows.impact * dense[places], rows.starts)
        assert best.hits[item] == sorted((-s, k) for k, s in enumerate(scores.tolist()) if s > 0)[:10]
    assert best.scored < 0.8 * 20 * 3000
