"""Merkle manifest of a document table, built with lag and lead windows.

Every row is a leaf. Leaves of one language, in order of their id, are hashed together run by
run until one subroot remains, and the subroots of all languages give the root. At each level a
node stands on the row of its first leaf, so its siblings lie a fixed number of rows away: lag and
lead columns of that offset, masked by the node's slot in its run, supply them, and the row of a
run's first node takes the parent's hash. A window never spans more than one block of some
hundred rows; the blocks' hashes are the leaves of the next, much shorter layer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.config import work_dir

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK = 256  # rows of a window at most


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """Hash of a row: each value as its UTF-8 length, a colon and its text; ``-`` where it is null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(part, values))


def folded(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, start, lambda node, run: digest(run["left"], node, run["right"]))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``place`` in their ``tree`` from 0, and the tree's ``size``.

    Rows are sorted in slices of a range partitioning. Counts of the slices, a row for each slice
    and tree, tell how many rows stand before a slice.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
            .select("*", F.spark_partition_id().alias("slice"), row.alias("row")).checkpoint())
    tree = Window.partitionBy("tree")
    counted = F.sum("rows").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = (rows.groupBy("tree", "slice").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
              .select("tree", "slice", (F.coalesce(counted, F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("rows").over(tree).alias("size")))
    return rows.join(slices, ["tree", "slice"]).withColumn("place", F.col("row") + F.col("shift")).drop("slice", "row", "shift")


def _levels(fan: int) -> int:
    """Levels that a window of at most ``BLOCK`` rows covers."""
    return max(n for n in range(1, BLOCK.bit_length()) if n == 1 or fan ** n <= BLOCK)


def _slot(fan: int, level: int) -> Column:
    return F.expr(f"place div {fan ** level} % {fan}")


def _in_block():
    return Window.partitionBy("tree", "block").orderBy("place")


def _climbed(nodes: DataFrame, fan: int) -> DataFrame:
    """Hash the nodes of each block together. Adds ``run0``, ``run1`` and so on, for
    each level the siblings before and after a row's node; ``node`` of a block's first row becomes the block's hash."""
    rows = nodes.withColumn("block", F.expr(f"place div {fan ** _levels(fan)}"))
    for level in range(_levels(fan)):
        step, slot = fan ** level, _slot(fan, level)
        before = [F.when(slot >= k, F.lag("node", k * step).over(_in_block())) for k in range(fan - 1, 0, -1)]
        after = [F.when(slot < fan - k, F.lead("node", k * step).over(_in_block())) for k in range(1, fan)]
        stands = (F.col("place") % step == 0) & (F.col("size") > step)  # a node of this level, and not the only one
        run = F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))
        rows = rows.withColumn(f"run{level}", F.when(stands, run)).withColumn(
            "node", F.when(stands & (slot == 0), digest(F.col("node"), F.col(f"run{level}.right"))).otherwise(F.col("node")))
    return rows


def _stored(nodes: DataFrame, rows: int) -> DataFrame:
    """A layer of about ``rows`` nodes, written in few files."""
    return nodes.repartition(1 + rows // 1_000_000).checkpoint()


def _tops(nodes: DataFrame, fan: int) -> tuple[list[DataFrame], DataFrame]:
    """All layers of nodes from the leaves up, and ``tree, node`` with each tree's last node."""
    rows, trees, most = nodes.agg(F.count("*"), F.count_if(F.col("place") == 0), F.max("size")).first()
    layers, most, block = [], most or 0, fan ** _levels(fan)
    while not layers or most > 1:
        layers.append(nodes)
        rows, most = rows // block + trees, -(-most // block)
        nodes = _stored(_climbed(nodes, fan).where(F.col("place") % block == 0).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / block).alias("size"), "node"), rows)
    return layers, nodes.select("tree", "node")


def _proofs(layers: list[DataFrame], top: DataFrame, fan: int) -> DataFrame:
    """The leaves with their ``proof`` and all other columns of ``top(tree, proof, ...)``."""
    above = top.withColumn("place", F.lit(0).cast("long"))
    for layer in reversed(layers):
        rows = _climbed(layer, fan).withColumn("path", F.array().cast("array<struct<left: string, right: string>>"))
        for level in reversed(range(_levels(fan))):
            step, slot = fan ** level, _slot(fan, level)
            parent = reduce(lambda found, k: found.when(slot == k, F.lag("path", k * step).over(_in_block())), range(1, fan),
                            F.when(slot == 0, F.col("path")))
            own = F.array_compact(F.array(f"run{level}"))
            rows = rows.withColumn("path", F.when(F.col("place") % step == 0, F.concat(own, parent)))
        rows = rows.drop("node", "size", *(f"run{level}" for level in range(_levels(fan))))
        above = (rows.join(above.withColumnRenamed("place", "block"), ["tree", "block"])
                 .withColumn("proof", F.concat("path", "proof")).drop("path", "block"))
    return above


def build_manifest(documents: DataFrame, reported: dict[str, str] | None = None, fan: int = 2) -> DataFrame:
    """Leaf, subroot, root and proof of every row of ``documents(doc_id, source, lang, n_chars, text)``.

    Returns ``doc_id, leaf, subroot, root, proof, reported_leaf``. ``proof`` lists for each level up
    to the root the siblings' hashes ``left`` and ``right`` of the node; ``folded(leaf, proof)`` gives
    the root again. ``fan`` nodes make a run; a last run may be shorter, even a single node. ``reported``
    names columns that hold another party's values, such as ``{"n_chars": "their_n_chars"}``;
    ``reported_leaf`` is the row's hash with these.

    Null values hash as ``-``, so they differ from empty ones. Null languages and null ids come
    first. Rows that share language and id are ordered by their hash; repeated rows are leaves of
    their own. An empty table gives no rows. Extra columns are neither hashed nor returned. A text is
    hashed as a whole in one expression, whatever its length.
    """
    if fan < 2:
        raise ValueError("a run needs two nodes at least")
    work_dir(documents.sparkSession)
    theirs = leaf(*(F.col((reported or {}).get(c, c)) for c in COLUMNS))
    own = leaf(*map(F.col, COLUMNS))
    # The text of a tree orders languages by their bytes, null first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = documents.select(tree.alias("tree"), "doc_id", own.alias("leaf"), (theirs if reported else own).alias("reported_leaf"))
    layers, subroots = _tops(_numbered(leaves, "doc_id", "leaf").withColumn("node", F.col("leaf")), fan)
    members = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "node", F.col("node").alias("subroot"))
    upper, root = _tops(_numbered(members, "member"), fan)
    top = root.select("tree", F.array().cast("array<struct<left: string, right: string>>").alias("proof"), F.col("node").alias("root"))
    languages = _proofs(upper, top, fan).select(F.col("member").alias("tree"), "proof", "subroot", "root")
    return _proofs(layers, languages, fan).select("doc_id", "leaf", "subroot", "root", "proof", "reported_leaf")


def audit(documents: DataFrame, reported: dict[str, str], fan: int = 2) -> DataFrame:
    """Whether another party's values of each row still lead to the root.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the hash of all
    siblings of the proof in order, the root that the reported row gives with the original siblings,
    and whether it is the true one. See ``build_manifest`` for the arguments and for unusual rows.
    """
    siblings = F.transform("proof", lambda run: F.concat(run["left"], run["right"]))
    return build_manifest(documents, reported, fan).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.col("reported_leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
