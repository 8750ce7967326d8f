import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.odd_rows import PLAIN, documents, empty
from vitrina.llm import exact_dedup
from vitrina.llm.components import connected_components
from vitrina.llm.exact_dedup import drop_duplicates, mark_duplicates
from vitrina.llm.sharding import assign_shards
from vitrina.llm.simhash import linked_fingerprints, near_duplicate_groups, one_per_group, plan_parts


def groups_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        return n if root[n] == n else find(root[n])

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = groups_of(set(got), [(a, b) for a, b in links if a != b])
    assert set(got) == set(range(61)) | set(range(100, 160)) | {200, 201}
    assert all((got[a] == got[b]) == (want[a] == want[b]) for a, b in itertools.combinations(got, 2))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_all_fingerprints_within_the_distance(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)} | {0, 3}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    links = [tuple(r) for r in linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), distance).collect()]
    assert all(apart(a, b) <= distance for a, b in links)
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if apart(a, b) <= distance]
    assert near and groups_of(signed, links) == groups_of(signed, near)


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_parts_leave_no_pair_out(distance):
    rng = np.random.default_rng(1)
    bits = (rng.random((500, 64)) < rng.random(64)).astype(float)
    parts = plan_parts(bits.T @ bits, 500, distance)
    assert sum(p.threshold + 1 for p in parts) == distance + 1
    used = [b for p in parts for b in p.bits]
    assert len(used) == len(set(used))


def simhash(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicates_by_brute_force(spark):
    base = " ".join(f"w{i}" for i in range(400))
    docs = documents(spark, [base, base + " end", base.replace("w7 ", "w8 "), base.replace("w200 ", ""), base[::-1]])
    rows = docs.select("doc_id", "text").collect()
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert sorted(r.fingerprint for r in got) == sorted(simhash(t) for _, t in rows)
    prints = {simhash(t) for _, t in rows}
    roots = groups_of(prints, [(a, b) for a, b in itertools.combinations(prints, 2)
                               if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2])
    smallest = defaultdict(lambda: 1 << 60)
    for doc_id, text in rows:
        root = roots[simhash(text)]
        smallest[root] = min(smallest[root], 1 << 60 if doc_id is None else doc_id)
    assert all(r.component_id == smallest[roots[r.fingerprint]] for r in got)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(smallest.values())
    assert near_duplicate_groups(empty(spark)).count() == 0


def test_unlike_texts_stay_whatever_their_keys(spark):
    texts = ["one two three four five", "rain falls on the old roof", "a ship left the harbour", "bread needs flour and time"]
    for keys in ([None] * 4, [7] * 4, [1, 1, None, None]):
        docs = spark.createDataFrame([*zip(keys, texts), (9, texts[3])], "doc_id long, text string")
        kept = one_per_group(docs).collect()
        assert sorted(r.text for r in kept) == sorted(texts)


@pytest.mark.parametrize("most_blocks", [0, 1 << 14])
def test_exact_duplicates_by_brute_force(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(exact_dedup, "MOST_BLOCKS", most_blocks)
    docs = documents(spark)
    rows = docs.select("doc_id", "text").collect()
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text or ""].append(doc_id)
    largest = {t: max((i for i in members if i is not None), default=None) for t, members in ids.items()}
    marked = mark_duplicates(docs)
    assert [c for c in marked.columns if c == "kept"] == ["kept"]
    got = marked.select("doc_id", "text", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.text or ""
        assert (r.keep_id, r.group_size) == (largest[text], len(ids[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert not r.kept or r.doc_id == r.keep_id
    assert sorted(r.text or "" for r in got if r.kept) == sorted(ids)
    clean = drop_duplicates(docs)
    assert clean.columns == docs.columns and clean.count() == len(ids)
    assert drop_duplicates(empty(spark)).count() == 0


def test_a_null_key_stays_only_without_another(spark):
    docs = spark.createDataFrame([(None, PLAIN), (3, PLAIN), (None, "alone")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in drop_duplicates(docs).collect()} == {(3, PLAIN), (None, "alone")}


def test_shards_are_even_stable_and_numbered(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'é' as text")
    before, after = assign_shards(docs, 40).collect(), {r.doc_id: r.shard for r in assign_shards(docs, 41).collect()}
    slots = defaultdict(list)
    for r in before:
        slots[r.shard].append(r.slot)
        assert r.grown_shard == after[r.doc_id] and r.grown_shard in (r.shard, 40) and r.size == 18
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 160
    assert 50 < sum(shard == 40 for shard in after.values()) < 150
    assert assign_shards(documents(spark), 3).count() == documents(spark).count()
    assert {r.shard for r in assign_shards(docs, 1).collect()} == {0}
    assert assign_shards(empty(spark), 3).count() == 0


def test_few_unique_texts_pass_for_repeated_ones(spark, monkeypatch):
    texts = F.when(F.col("id") < 150_000, F.concat(F.lit("copy "), F.floor(F.col("id") / 3))).otherwise(F.concat(F.lit("own "), "id"))
    rows = spark.range(400_000).select(texts.alias("_text"))
    found = exact_dedup.possibly_repeated(rows).groupBy(F.col("_text").startswith("copy").alias("copy"), "again").count().collect()
    counts = {(r["copy"], r["again"]): r["count"] for r in found}
    assert counts[True, True] == 150_000 and (True, False) not in counts and counts[False, True] < 0.1 * 250_000
    monkeypatch.setattr(exact_dedup, "PLACES_EACH", 1)  # a crowded filter only lets more rows through
    crowded = exact_dedup.possibly_repeated(rows)
    assert crowded.where("_text like 'copy%' and not again").count() == 0
