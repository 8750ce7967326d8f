import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.odd_rows import documents, empty
from vitrina.llm.merkle_manifest import build_trees, fold, prove_rows, read_proofs

VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(leaves):
    """The root over ``leaves`` and, for each, the digests of its siblings on the way up."""
    proofs, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    nodes = list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    proofs[leaf] += [nodes[k] for k in run if k != node]
        under = [[x for node in run for x in under[node]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """Leaf, root of the source, root and siblings of every row, by its position."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = [sha("".join(field(r[v]) for v in VALUES)) for r in rows]
    sources = defaultdict(list)
    for i, r in enumerate(rows):
        sources[r["source"]].append(i)
    first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    order = sorted(sources, key=first)
    trees = {}
    for s in order:
        sources[s].sort(key=lambda i: (first(rows[i]["doc_id"]), leaf[i]))
        trees[s] = by_hand([leaf[i] for i in sources[s]])
    root, above = by_hand([trees[s][0] for s in order])
    return sorted((leaf[i], trees[s][0], root, "".join(trees[s][1][k] + above[n]))
                  for n, s in enumerate(order) for k, i in enumerate(sources[s]))


def proven(docs):
    rows = prove_rows(docs, VALUES, "source", "doc_id", carry=["doc_id"]).withColumn("folded", fold(F.col("leaf"), F.col("proof")))
    found = rows.collect()
    assert all(r["folded"] == r["root"] for r in found)
    return sorted((r["leaf"], r["subroot"], r["root"], "".join(p["others"] for p in r["proof"])) for r in found)


def test_proofs_equal_those_built_by_hand(spark):
    odd = documents(spark)
    assert proven(odd) == expected(odd.collect())
    # One source large enough for several pages, some small ones, and one without a name.
    many = spark.range(1700).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text é "), F.col("id")).alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") >= 40, "big").when(F.col("id") % 4 == 0, None).otherwise(F.concat(F.lit("ñ"), F.col("id") % 4)).alias("source"),
        F.lit(3).cast("long").alias("n_chars"))
    assert proven(many) == expected(many.collect())


def test_trees_of_many_page_levels(spark):
    for size in (1, 3, 4, 10, 28):
        leaves = [sha(str(i)) for i in range(size)]
        rows = spark.createDataFrame([("t", i, d) for i, d in enumerate(leaves)], "tree string, rank long, digest string")
        root, proofs = by_hand(leaves)
        trees = build_trees(rows, levels=1)
        assert trees.tops.first()["root"] == root
        some = rows.where("rank % 3 != 1").withColumn("asked", F.col("digest")).drop("digest")
        found = {r["rank"]: r for r in read_proofs(trees, some.union(some.limit(1).withColumn("rank", F.lit(99).cast("long")))).collect()}
        assert sorted(found) == [i for i in range(size) if i % 3 != 1]
        for i, r in found.items():
            assert r["digest"] == r["asked"] == leaves[i] and "".join(s["others"] for s in r["proof"]) == "".join(proofs[i])


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    rows = prove_rows(documents(spark), VALUES, "source", "doc_id", carry=["doc_id"])
    assert rows.where(fold(F.sha2(F.lit("other").cast("binary"), 256), F.col("proof")) == F.col("root")).count() == 0


def test_empty_table(spark):
    found = prove_rows(empty(spark), VALUES, "source", "doc_id", carry=["doc_id"])
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof"] and found.count() == 0
