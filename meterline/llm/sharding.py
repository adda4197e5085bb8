"""Hierarchical weighted hash tree: documents descend region, rack and shard.

At each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the document id
and the child's path; the smallest draw wins, so a child receives a share proportional to
its weight. Changing a weight moves documents only between that child and its siblings:
all other subtrees keep their documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGION_RACKS, RACK_SHARDS = 2, 4


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has a number and a weight; a group weighs what it holds."""

    path: str
    children: tuple[Node, ...] = ()
    shard: int = -1
    own: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own


def site_tree(shards: int, founding: int = 16) -> Node:
    """The first ``founding`` shards fill regions of two racks with four shards each; every
    shard beyond them is opened as a region of its own. A new region draws documents from
    the others and never makes them exchange any, so one more shard only takes rows."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    regions: list[Node] = []
    size = REGION_RACKS * RACK_SHARDS
    first = min(shards, founding)
    for r in range(0, first, size):
        racks = tuple(
            Node(f"{r // size}/{(k - r) // RACK_SHARDS}", tuple(
                Node(f"{r // size}/{(k - r) // RACK_SHARDS}/{s}", shard=s)
                for s in range(k, min(k + RACK_SHARDS, first))))
            for k in range(r, min(r + size, first), RACK_SHARDS))
        regions.append(Node(str(r // size), racks))
    regions += [Node(f"site-{s}", (Node(f"site-{s}/0", (Node(f"site-{s}/0/{s}", shard=s),)),))
                for s in range(first, shards)]
    return Node("", tuple(regions))


def place(key: Column, tree: Node, seed: int = 0) -> Column:
    """The number of the shard that ``key`` reaches; a null key has a fixed place too."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return place(key, tree.children[0], seed)
    named = key.cast("string")
    draws = []
    for i, child in enumerate(tree.children):
        bits = F.shiftrightunsigned(F.xxhash64(named, F.lit(child.path), F.lit(seed)), 12)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
        draws.append(F.struct((-F.log(uniform) / F.lit(child.weight)).alias("draw"), F.lit(i).alias("child")))
    chosen = F.array_min(F.array(*draws))["child"]
    out = F.when(chosen == 0, place(key, tree.children[0], seed))
    for i, child in enumerate(tree.children[1:], 1):
        out = out.when(chosen == i, place(key, child, seed))
    return out


def shard_documents(documents: DataFrame, shards: int = 16, slices: int = 1024) -> DataFrame:
    """Place every document in a shard and number the documents of each shard from 0.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: ``size`` is the text's
    UTF-8 length plus one, ``grown_shard`` the place with one more shard. Shard and grown
    shard depend on the id and the number of shards alone. A null text counts as empty;
    rows that repeat an id lie in the same shard with slots of their own; an empty table
    gives no rows. Slots are numbered inside hash slices of a shard and shifted by the
    slices before them, so no task holds a whole shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        place(F.col("doc_id"), site_tree(shards)).alias("shard"),
        place(F.col("doc_id"), site_tree(shards + 1)).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"))
    by_slice = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("shard", "slice").count()
              .select("shard", "slice", F.coalesce(F.sum("count").over(by_slice), F.lit(0)).alias("before")))
    order = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("inner", F.row_number().over(order) - 1).join(before, ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inner")).alias("slot"), "grown_shard"))
