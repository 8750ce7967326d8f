"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last
tree. The manifest stores, under each node's digest, the digests of its children. Proofs
are read from it from the top: a request goes from the root to its leaf by the digits of
its rank and collects the children that it does not take; the path is then turned round.

The records of six levels lie together in a page under the digest of their top node, so a
tree needs one join for every six levels. Requests for the same page go down together.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.columns import ROW, col, unpacked
from vitrina.operators.ordering import number_rows
from vitrina.session import cut_lineage

#: Children of a node.
WIDTH = 3
_STEP = "struct<place: int, others: string>"


def digest_of(*values: Column) -> Column:
    """SHA-256 of the values in order, as hex text. A null counts as ``-``, any other value as
    its length in UTF-8 bytes, a colon and itself."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def page_records(digests: Sequence[str], levels: int, whole_tree: bool) -> tuple[str, list[tuple[str, list[str]]]]:
    """The top digest over ``digests`` and a (digest, children) record for each node above them.

    A page that is not the whole tree has siblings, so it reaches its full height even if
    a single node is left before. That height is ``levels``.
    """
    records: list[tuple[str, list[str]]] = []
    nodes, height = list(digests), 0
    while len(nodes) > 1 or not whole_tree and height < levels:
        runs = [nodes[i:i + WIDTH] for i in range(0, len(nodes), WIDTH)]
        nodes, height = [_hash(run) for run in runs], height + 1
        records += zip(nodes, runs)
    return nodes[0], records


class Manifest(NamedTuple):
    """``pages`` holds the records of all trees by digest; ``tops`` one row per tree with its
    ``tree``, ``root``, number of leaves (``size``), number of page levels (``depth``) and
    the proof of the root in a tree ``above`` it, if any. A page has up to ``levels`` levels."""

    pages: DataFrame
    tops: DataFrame
    levels: int


def build_trees(leaves: DataFrame, levels: int = 6) -> Manifest:
    """The manifest of one tree per ``tree``, which is never null, over its leaves' ``digest`` in
    the order of ``rank``, which counts from 0 without gaps."""

    @F.arrow_udf("struct<root: string, records: array<struct<node: string, children: array<string>>>>")
    def climb(digests: pa.Array, whole: pa.Array) -> pa.Array:
        made = [page_records(d.as_py(), levels, w.as_py()) for d, w in zip(digests, whole)]
        return pa.array([{"root": top, "records": [{"node": n, "children": c} for n, c in records]} for top, records in made],
                        pa.struct([("root", pa.string()), ("records", pa.list_(pa.struct(
                            [("node", pa.string()), ("children", pa.list_(pa.string()))])))]))

    nodes = leaves.select("tree", "rank", "digest")
    sizes = cut_lineage(nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("size")))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    width = WIDTH ** levels
    pages, tops, depth, reach = [], [], 1, width
    while True:
        # At most ``width`` digests come together, in the order of their ranks.
        at_foot = nodes.groupBy("tree", F.floor(F.col("rank") / width).alias("page")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("foot"))
        climbed = at_foot.join(sizes, "tree").select(
            "tree", F.col("page").alias("rank"), "size", climb(F.col("foot.digest"), F.col("size") <= reach).alias("made"))
        climbed = cut_lineage(climbed.select("tree", "rank", "size", F.col("made.root").alias("digest"), "made.records"))
        pages.append(climbed.select("digest", "records"))
        tops.append(climbed.where(F.col("size") <= reach).select(
            "tree", F.col("digest").alias("root"), "size", F.lit(depth).alias("depth"),
            F.expr(f"cast(array() as array<{_STEP}>)").alias("above")))
        if largest <= reach:
            break
        nodes = climbed.where(F.col("size") > reach).select("tree", "rank", "digest")
        depth, reach = depth + 1, reach * width
    return Manifest(functools.reduce(DataFrame.unionAll, pages), functools.reduce(DataFrame.unionAll, tops), levels)


def read_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (``tree``, ``rank``, ``asked``) with the tree's ``root``, the ``digest`` at that rank and its ``proof``.

    The proof has a step for each run of siblings on the way up: the digests of the
    ``others``, joined from left to right, and the node's own ``place`` among them.
    Requests for leaves that do not exist are left out.
    """
    levels, width = manifest.levels, WIDTH ** manifest.levels

    @F.arrow_udf(f"array<struct<at: int, rank: long, digest: string, proof: array<{_STEP}>>>")
    def descend(tops: pa.Array, pages: pa.Array, feet: pa.Array, records: pa.Array, above: pa.Array, ranks: pa.Array) -> pa.Array:
        found = []
        for top, page, foot, stored, rest, wanted in zip(*(x.to_pylist() for x in (tops, pages, feet, records, above, ranks))):
            children = {r["node"]: r["children"] for r in stored}
            height = next(h for h in range(levels + 1) if WIDTH ** h >= min(foot, width))
            rows = []
            for at, rank in enumerate(wanted):
                digest, path = top, []
                for level in reversed(range(height)):
                    place, run = (rank - page * width) // WIDTH ** level % WIDTH, children[digest]
                    if place >= len(run):
                        break
                    path.append({"place": place, "others": "".join(run[:place] + run[place + 1:])})
                    digest = run[place]
                else:
                    rows.append({"at": at, "rank": rank, "digest": digest, "proof": path[::-1] + rest})
            found.append(rows)
        step = pa.struct([("place", pa.int32()), ("others", pa.string())])
        return pa.array(found, pa.list_(pa.struct(
            [("at", pa.int32()), ("rank", pa.int64()), ("digest", pa.string()), ("proof", pa.list_(step))])))

    # A digest stands for all that lies below it, so of equal pages one is enough.
    stored = manifest.pages.groupBy(F.col("digest").alias("_digest")).agg(F.first("records").alias("records"))
    tops = manifest.tops.select(F.col("tree").alias("_tree"), "root", "size", "depth", "above")
    asked = requests.where("rank >= 0").select("tree", "rank", "asked")
    reached = tops.select("*", F.lit(0).cast("long").alias("_page"), F.col("root").alias("top")).where("false")
    for depth in range(tops.agg(F.max("depth")).first()[0] or 1, 0, -1):
        below = width ** (depth - 1)  # leaves under each node at the foot of these pages
        reached = reached.unionByName(tops.where(F.col("depth") == depth).select(
            "*", F.lit(0).cast("long").alias("_page"), F.col("root").alias("top")))
        nodes = asked if depth == 1 else asked.select(
            "tree", F.floor(F.col("rank") / below).alias("rank"), F.lit(True).alias("asked")).distinct()
        # At most ``width`` nodes lie at the foot of a page.
        wanted = nodes.groupBy("tree", F.floor(F.col("rank") / width).alias("page")).agg(
            F.collect_list(F.struct("rank", "asked")).alias("wanted"))
        found = wanted.join(reached, (F.col("tree") == F.col("_tree")) & (F.col("page") == F.col("_page"))).join(
            stored, F.col("top") == F.col("_digest")).select("tree", "root", "size", "wanted", F.explode(descend(
                F.col("top"), F.col("page"), F.ceil(F.col("size") / below), F.col("records"), F.col("above"), F.col("wanted.rank"))).alias("node"))
        if depth > 1:
            reached = cut_lineage(found.select(
                F.col("tree").alias("_tree"), "root", "size", F.lit(depth - 1).alias("depth"), F.col("node.proof").alias("above"),
                F.col("node.rank").alias("_page"), F.col("node.digest").alias("top")))
    return found.select("tree", "node.rank", F.expr("wanted[node.at].asked").alias("asked"), "root", "node.digest", "node.proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(
        F.substr(step["others"], F.lit(1), 64 * step["place"]), digest,
        F.substr(step["others"], 64 * step["place"] + 1)).cast("binary"), 256))


def _tree_of(group: str) -> Column:
    """The group's text after a mark, so that a null group has a name too and comes first."""
    return F.coalesce(F.concat(F.lit("="), col(group).cast("string")), F.lit(""))


def prove_rows(rows: DataFrame, values: Sequence[str], group: str, order_by: str, carry: Sequence[str]) -> DataFrame:
    """The ``carry`` columns of every row, its ``leaf``, its group's root (``subroot``), the ``root`` of all and the ``proof``.

    A leaf is the digest of the row's ``values``. Leaves of a group ascend by ``order_by``,
    nulls first; rows that tie there ascend by their digest, and repeated rows are leaves of
    their own. Groups ascend by their text, nulls first. A carried column named like a
    result gives way. An empty input gives an empty result.
    """
    leaves = rows.select(F.struct(*[col(c).alias(c) for c in carry]).alias("asked"), _tree_of(group).alias("tree"),
                         col(order_by).alias("_order"), digest_of(*[col(v) for v in values]).alias("digest"))
    leaves = cut_lineage(number_rows(leaves, ["_order", "digest"], "rank", group_by=["tree"], start=0))
    groups = build_trees(leaves)
    subroots = number_rows(groups.tops.select("tree", "root"), ["tree"], "rank", start=0).select(
        F.lit("all").alias("tree"), "rank", F.col("root").alias("digest"), F.col("tree").alias("asked"))
    whole = build_trees(subroots)
    above = read_proofs(whole, subroots).select(F.col("asked").alias("tree"), F.col("proof").alias("above"))
    tops = groups.tops.drop("above").join(above, "tree").select(groups.tops.columns)
    root = whole.tops.first()
    proofs = read_proofs(groups._replace(tops=tops), leaves)
    return unpacked(proofs.select(F.col("asked").alias(ROW), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                                  F.lit(root and root["root"]).cast("string").alias("root"), "proof"),
                    carry, ["leaf", "subroot", "root", "proof"])
