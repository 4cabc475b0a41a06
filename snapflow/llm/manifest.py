"""Merkle manifest of a dataset: one digest that changes with any row, and a proof for every row.

The rows of each part of the dataset (a language, say) are the leaves of a
binary hash tree, and the roots of the parts are the leaves of a last one.
Only every eighth level is stored.  To prove its rows, each aligned subtree of
up to 256 stored nodes is gathered in one row, its missing levels are computed
again, the siblings on the way up are handed out and the rest is forgotten.
The paths above a subtree are joined once for the subtree, not for each row,
so no part of the work grows with the height of the tree or the size of a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.operators.sequence import assign_dense_sequence

from .tables import read_table, stored

# Levels between two stored ones; a subtree holds 2 ** LEVELS nodes.
LEVELS = 8
PATH = "array<struct<sibling: string, before: boolean>>"


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 over the values: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _above(level: Column) -> Column:
    """The level above ``level``: the digest of every two neighbours, or of a last one alone."""
    return F.transform(F.sequence(F.lit(0), F.size(level) - 1, F.lit(2)), lambda i: F.sha2(
        F.concat(F.get(level, i), F.coalesce(F.get(level, i + 1), F.lit(""))), 256))


def _all_levels(nodes: Column, height: Column) -> Column:
    """``nodes`` and the ``height`` levels above them."""
    begin = F.array(nodes).cast("array<array<string>>")
    steps = F.filter(F.sequence(F.lit(0), height), lambda step: step > 0)
    return F.aggregate(steps, begin, lambda levels, _: F.concat(levels, F.array(_above(F.element_at(levels, -1)))))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree of ``tree``, ``place``, ``size``, ``node`` and other columns.

    ``members`` holds the nodes in order and ``height`` the levels up to the
    subtree's own root, which is the root of the tree if no other subtree is left.
    """
    size = F.col("size")
    needed = F.when(size <= 1, 0).otherwise(F.least(F.lit(LEVELS), F.length(F.bin(size - 1))))
    others = [c for c in nodes.columns if c not in ("tree", "place", "size", "node")]
    return (nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "node", *others))).alias("members"),
                 F.max(needed).alias("height"), F.max(F.ceil(size / 2 ** LEVELS)).alias("size")))


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The stored levels of all trees, from ``nodes`` to one root for each tree of up to ``largest`` nodes."""
    levels = [nodes]
    while len(levels) == 1 or largest > 1:
        largest = -(-largest // 2 ** LEVELS)
        members = F.transform("members", lambda member: member["node"])
        top = F.element_at(_all_levels(members, F.col("height")), -1)
        levels.append(stored(_subtrees(levels[-1].select("tree", "place", "size", "node")).select(
            "tree", "place", "size", F.get(top, F.lit(0)).alias("node")), "manifest_level"))
    return levels


def _proofs(levels: Column) -> Column:
    """Each of the subtree's ``members`` with its siblings in ``levels`` and then those in ``path``."""
    def step(i: Column, k: Column) -> Column:
        at = F.call_function("shiftright", i, k)
        return F.struct(F.get(F.get(levels, k), at.bitwiseXOR(F.lit(1))).alias("sibling"), (at % 2 == 1).alias("before"))

    below_root = F.filter(F.sequence(F.lit(0), F.col("height")), lambda k: k < F.col("height"))
    return F.transform("members", lambda member, i: F.struct(
        member.alias("member"), F.concat(F.transform(below_root, lambda k: step(i, k)), F.col("path")).alias("path")))


def _descend(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with each node's ``path`` and what else ``top`` holds for its ``tree`` and ``place``."""
    above = top
    for nodes in reversed(levels[:-1]):
        passed_on = [c for c in above.columns if c not in ("tree", "place", "path", "node")]
        regrown = _all_levels(F.transform("members", lambda member: member["node"]), F.col("height"))
        # Bound to a name by a list of one, so that the levels are computed once for a subtree.
        proofs = F.get(F.transform(F.array(regrown), _proofs), F.lit(0))
        above = (_subtrees(nodes).drop("size").join(above, ["tree", "place"])
                 .select("tree", *passed_on, F.inline(proofs))
                 .select("tree", *passed_on, "path", "member.*"))
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives with the siblings of ``path``."""
    def joined(node: Column, step: Column) -> Column:
        other = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["before"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, leaf, joined)


def with_proofs(leaves: DataFrame, part: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` of the row's part, ``root`` of the dataset and ``path``.

    Leaves of a ``part`` ascend by ``order``, then by their digest and other
    columns; parts ascend by name, nulls first.  ``path`` lists, from the leaf
    to the root, each ``sibling`` (null for a last node without one) and whether
    it stands ``before`` the node.  A null part or order is a value like any
    other, repeated rows are leaves of their own, and an empty table has no root
    and returns no row.  ``leaves`` should hold few and short columns, since all
    of them travel; ``part``, ``order`` and ``leaf`` must differ from the names
    added here.
    """
    names = leaves.columns
    inner = [f"c{i}" for i in range(len(names))]
    part, order, leaf = (inner[names.index(name)] for name in (part, order, leaf))
    # Fixed first: the ranking below reads the rows twice.
    ranked = stored(assign_dense_sequence(stored(leaves.toDF(*inner), "manifest_leaves"), [part, order, leaf], "rank"),
                    "manifest_ranks")
    parts = ranked.groupBy(part).agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    parts = stored(assign_dense_sequence(parts, ["first"], "tree", distinct_rows=True), "manifest_parts")
    totals = parts.agg(F.max("size"), F.count(F.lit(1))).first()
    named = parts.withColumnRenamed(part, "part")
    nodes = stored(ranked.join(named, ranked[part].eqNullSafe(named["part"])).select(
        "tree", (F.col("rank") - F.col("first")).alias("place"), "size", F.col(leaf).alias("node"),
        *[c for c in inner if c != leaf]), "manifest_nodes")

    levels = _climb(nodes, totals[0] or 0)
    subroots = levels[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"),
                                 F.lit(totals[1]).alias("size"), "node")
    upper = _climb(subroots, totals[1])
    whole = _descend(upper, upper[-1].select("tree", "place", F.col("node").alias("root"), F.array().cast(PATH).alias("path")))
    tops = whole.select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "root",
                        F.col("node").alias("subroot"), "path")
    return _descend(levels, tops).select(*[F.col("node" if c == leaf else c).alias(name) for c, name in zip(inner, names)],
                                         "subroot", "root", "path")


def document_leaves(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``leaf`` and ``tampered``: the leaf as it would be with another ``n_chars``.

    Rows are tampered with where seven divides the CRC-32 of the id.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    longer = [F.col("n_chars") + 1 if i == 3 else c for i, c in enumerate(columns)]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return docs.select("doc_id", "lang", row_digest(*columns).alias("leaf"),
                       F.when(chosen, row_digest(*longer)).alias("tampered"))


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every row of ``documents``, and whether the manifest accepts it.

    A seventh of the rows is presented with a changed length, which the
    manifest must refuse; a null length cannot be changed.
    """
    proven = with_proofs(document_leaves(read_table(spark, data_dir, "documents")), "lang", "doc_id")
    siblings = F.array_join(F.transform("path", lambda step: step["sibling"]), "")
    checked = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                            folded(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
