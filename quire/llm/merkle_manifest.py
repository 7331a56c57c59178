"""A manifest of a table as hash trees: one tree for each group of rows, and one over the groups' roots.

Every row is a leaf. In each group the leaves follow their ids, neighbours are hashed in pairs up to the group's
root, and these roots in turn up to the root of the table. With a row, its siblings on the way up and the root,
anybody can check that the row is unchanged without reading the table.

Leaves find their place without being sorted: the ids of each group are merged into bitmaps, of which only
non-empty 64-bit words are stored, each with the number of ids before it. A leaf's place is that number plus the
bits before its own in the word. Places are then dealt into arrays of 256 slots, each of which is reduced by
itself; the arrays' roots are the leaves of the next level, so four levels hold four billion rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.storage import save
from quire.operators.positions import running_total
from quire.session import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_LEVELS = 8
SLOTS = 1 << _LEVELS


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: SHA-256 over each value as its number of bytes, a colon and its text, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build_manifest(rows: DataFrame, columns: tuple = COLUMNS, row_id: str = "doc_id", group: str = "lang",
                   keep: tuple = ()) -> DataFrame:
    """(row_id, keep..., leaf, subroot, root, proof) for every row.

    ``leaf`` is the digest of ``columns``, ``subroot`` the root of the row's group, ``root`` that of the table, and
    ``proof`` the siblings from the leaf to the root for :func:`fold`. Groups follow the bytes of their names, NULL
    first; a node without a neighbour is hashed alone. Ids are integers. A row whose id is NULL or occurs again in its group has
    no place of its own: it keeps its leaf, is in no tree, and its other columns are NULL. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    place_in_word = F.expr("shiftleft(1L, cast(id & 63 as int))")
    places_before = F.expr("~shiftleft(-1L, cast(id & 63 as int))")
    word = F.shiftright("id", 6)
    ids = rows.select(tree, F.col(row_id).cast("long").alias("id")).filter("id is not null")
    once = ids.groupBy("tree", "id").agg(F.count("*").alias("n")).filter("n = 1")
    bitmaps = once.groupBy("tree", word.alias("word")).agg(F.bit_or(place_in_word).alias("bits"))
    bitmaps = running_total(bitmaps.withColumn("n", F.bit_count("bits")), ["tree", "word"], "n", "before")
    trees = bitmaps.groupBy("tree").agg(F.sum("n").alias("size"), F.min("before").alias("first"))
    trees = materialize(running_total(trees.withColumn("one", F.lit(1)), ["tree"], "one", "place"))
    widest, n_trees = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()

    digests = rows.select(tree, F.col(row_id).cast("long").alias("id"), row_digest([F.col(c) for c in columns]).alias("node"),
                          F.struct(F.col(row_id).alias("row_id"), *keep).alias("kept"))
    index = bitmaps.join(trees.select("tree", "size", "first"), "tree").select(
        "tree", "word", "bits", "size", (F.col("before") - F.col("first")).alias("before"))
    placed = digests.withColumn("word", word).join(index, ["tree", "word"], "left")
    rank = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(places_before))
    has_place = F.col("bits").bitwiseAND(place_in_word) != 0
    placed = save(placed.select("tree", "size", F.when(has_place, rank).alias("place"), "node", "kept"), "manifest-leaves")

    grown, subroots = _grow(placed.filter("place is not null"), widest)
    tops = trees.select("tree", "place").join(subroots, "tree").select(
        F.lit("").alias("tree"), F.lit(n_trees).cast("long").alias("size"), "place", "node", F.struct(F.col("tree").alias("of")).alias("kept"))
    tops = _grow(save(tops, "manifest-subroots"), n_trees)[0].select(
        F.col("kept.of").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    kept = [F.col("kept.row_id").alias(row_id), *(F.col("kept")[c].alias(c) for c in keep), F.col("node").alias("leaf")]
    found = grown.join(save(tops, "manifest-tops"), "tree").select(
        *kept, F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "rest").alias("proof"))
    none = F.lit(None).cast("string")
    return found.unionByName(placed.filter("place is null").select(
        *kept, none.alias("subroot"), none.alias("root"), F.lit(None).cast("array<string>").alias("proof")))


def _grow(nodes: DataFrame, widest: int) -> tuple[DataFrame, DataFrame]:
    """Add ``root`` and ``proof`` to (tree, size, place, node, kept); also return each tree's root as (tree, node).

    No tree has more than ``widest`` nodes.
    """
    arrays = nodes.groupBy("tree", "size", F.shiftright("place", _LEVELS).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "kept"))).alias("slots"))
    reduced = save(arrays.select("tree", "size", "part", _reduce("slots.node", "size").alias("node")), "manifest-nodes")
    if widest > SLOTS:
        size = F.ceil(F.col("size") / SLOTS).alias("size")
        above, roots = _grow(reduced.select("tree", size, F.col("part").alias("place"), "node", F.struct(F.lit(0)).alias("kept")),
                             -(-widest // SLOTS))
        above = above.select("tree", F.col("place").alias("part"), "root", F.col("proof").alias("above"))
    else:
        roots = reduced.select("tree", "node")
        above = reduced.select("tree", "part", F.col("node").alias("root"), F.array().cast("array<string>").alias("above"))
    paths = arrays.join(above, ["tree", "part"]).withColumn("paths", _siblings("slots.node", "size"))
    slots = paths.select("tree", "root", "above", F.explode(F.arrays_zip("slots", "paths")).alias("at"))
    return slots.select("tree", "at.slots.*", "root", F.concat("at.paths", "above").alias("proof")), roots


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """All levels over the nodes of one slot array, whose tree has ``size`` nodes in all on the lowest of them."""
    made = [nodes]
    while len(nodes) > 1 or size > SLOTS and len(made) <= _LEVELS:
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        made.append(nodes)
    return made


@F.arrow_udf(T.StringType())
def _reduce(nodes: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array([levels(n, s)[-1][0] for n, s in zip(nodes.to_pylist(), sizes.to_pylist())], pa.string())


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _siblings(nodes: pa.Array, sizes: pa.Array) -> pa.Array:
    """For each node of a slot array, its sibling on every level: ``L`` or ``R`` for its side and the digest, or nothing."""
    found = []
    for row, size in zip(nodes.to_pylist(), sizes.to_pylist()):
        marked = []
        for level in levels(row, size)[:-1]:
            pairs = [("R" + b, "L" + a) for a, b in zip(level[::2], level[1::2])]
            marked.append([side for pair in pairs for side in pair] + [""] * (len(level) % 2))
        found.append([[level[i >> up] for up, level in enumerate(marked)] for i in range(len(row))])
    return pa.array(found, pa.list_(pa.list_(pa.string())))


@F.arrow_udf(T.StringType())
def fold(leaves: pa.Array, proofs: pa.Array) -> pa.Array:
    """The root that a leaf and its proof lead to; NULL without a proof. It is the table's if the row is unchanged."""
    roots = []
    for node, proof in zip(leaves.to_pylist(), proofs.to_pylist()):
        for step in proof or ():
            node = digest(step[1:] + node if step[:1] == "L" else node + step[1:])
        roots.append(node if proof is not None else None)
    return pa.array(roots, pa.string())


def proof_digest(proof: Column | str) -> Column:
    """Digest of the siblings of a proof, from the leaf up."""
    return F.sha2(F.translate(F.array_join(proof, ""), "LR", ""), 256)
