"""A Merkle manifest of a table: one hash for all of it, and a proof for each row.

Each row is a leaf. The leaves of a language, in ascending order of their ids,
are hashed eight at a time until one node, the language's subroot, is left;
the subroots, in the order of their languages, are hashed in the same way into
the root. A row's proof is the list of its siblings on the way up: with the row
and the proof anyone can recompute the root.

Places in the order come from a range partitioning and the sizes of its parts,
not from one sorted task. Aligned blocks of 512 nodes then keep each level of
their part of the tree as one string of hexadecimal digests: a parent hashes a
substring of fixed width, and what stands beside a node in that substring are
its siblings. The top nodes of the blocks are the leaves of the next tier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skirmish.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
LEVELS = 3
BLOCK = FAN_OUT ** LEVELS
DIGEST = 64
RUN = FAN_OUT * DIGEST


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _placed(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``id`` (unique), ``at`` (the place in the group, from 0) and ``n`` (the group's size).

    Only one row for each part and group goes through a window, and there are
    as many parts as shuffle partitions.
    """
    keys = [group, *order]
    rows = materialize(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                       .withColumn("id", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("id", 33)
    one_group = Window.partitionBy("of")
    parts = (rows.groupBy(part.alias("part"), F.col(group).alias("of"))
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
             .select("part", "of", "first", F.sum("size").over(one_group).alias("n"),
                     (F.sum("size").over(one_group.orderBy("part")) - F.col("size")).alias("before")))
    return (rows.join(parts, (part == parts["part"]) & rows[group].eqNullSafe(parts["of"]))
            .withColumn("at", F.col("before") + F.col("id") - F.col("first"))
            .drop("part", "of", "first", "before"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN + 1, F.lit(RUN)), 256)), "")


def _blocks(nodes: DataFrame, group: str, carried: list[str]) -> DataFrame:
    """Aligned blocks of ``nodes`` with their levels as strings; ``top`` is the node that is left."""
    member = F.struct("at", "id", "node", *carried)
    blocks = (nodes.groupBy(group, F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.array_sort(F.collect_list(member)).alias("members"))
              .withColumn("level0", F.array_join(F.col("members.node"), "")))
    for i in range(1, LEVELS + 1):
        blocks = blocks.withColumn(f"level{i}", F.when(F.col("n") > FAN_OUT ** (i - 1), _parents(F.col(f"level{i - 1}"))))
    top = F.coalesce(*[f"level{i}" for i in reversed(range(LEVELS + 1))])
    return materialize(blocks.withColumn("top", top), "manifest")


def _siblings(at: Column, level: int) -> Column:
    """The digests before and after the node above place ``at`` of a block, within its run of eight."""
    own = F.floor(at / FAN_OUT ** level).cast("int")
    first = F.floor(own / FAN_OUT).cast("int") * FAN_OUT
    text = F.col(f"level{level}")
    return F.struct(F.substring(text, first * DIGEST + 1, (own - first) * DIGEST).alias("before"),
                    F.substring(text, (own + 1) * DIGEST + 1, (first + FAN_OUT - 1 - own) * DIGEST).alias("after"))


def _opened(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """One row for each node of the blocks, with its ``path`` of siblings up to the ``root``."""
    depth = reduce(lambda d, i: F.when(F.col("n") > FAN_OUT ** i, i + 1).otherwise(d), range(LEVELS), F.lit(0))
    if above is None:
        blocks = blocks.withColumns({"root": F.col("top"), "subroot": F.lit(None).cast("string")})
        higher = F.array().cast("array<struct<before:string,after:string>>")
    else:
        blocks = blocks.join(above.select("id", "path", "root", "subroot"), "id")
        higher = F.col("path")
    own = F.transform("members", lambda m: F.struct(m.alias("member"), F.concat(F.slice(
        F.array(*[_siblings(F.pmod(m["at"], F.lit(BLOCK)), i) for i in range(LEVELS)]), F.lit(1), depth), higher)
        .alias("path")))
    return blocks.select("root", "subroot", F.inline(own)).select("member.*", "path", "root", "subroot")


def _tiers(nodes: DataFrame, group: str, carried: list[str]) -> list[DataFrame]:
    """Blocks of the nodes, blocks of their top nodes and so on, until each group has one block."""
    tiers = [_blocks(nodes, group, carried)]
    while (tiers[-1].agg(F.max("n")).first()[0] or 0) > BLOCK:
        tops = tiers[-1].select(group, "id", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"),
                                F.col("top").alias("node"))
        tiers.append(_blocks(tops, group, []))
    return tiers


def row_proofs(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id``, ``leaf``, ``path``, ``subroot``, ``root`` and the columns ``carried`` of each row of ``docs``.

    ``path`` lists, from the leaf to the root, the digests before and after the
    node in its run of eight; a level without siblings has empty strings. Null
    ids come first in their language, and a null language before all others.
    Repeated ids are ordered by their leaves, so the root does not depend on
    how the rows are stored. An empty table has no rows and no root.
    """
    # Finding the bounds of the ranges reads the leaves once more, so the texts are hashed before.
    leaves = materialize(docs.select("doc_id", "lang", leaf_digest([docs[c] for c in FIELDS]).alias("node"), *carried),
                         "manifest")
    rows = _tiers(_placed(leaves, "lang", ["doc_id", "node"]), "lang", ["doc_id", *carried])
    languages = rows[-1].select("lang", F.col("id").alias("block_id"), F.col("top").alias("node"), F.lit(0).alias("all"))
    above = None
    for tier in reversed(_tiers(_placed(languages, "all", ["lang"]), "all", ["block_id"])):
        above = _opened(tier, above)
    above = above.select(F.col("block_id").alias("id"), "path", "root", F.col("node").alias("subroot"))
    for tier in reversed(rows):
        above = _opened(tier, above)
    return above.withColumnRenamed("node", "leaf")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path of siblings lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def verify_received(docs: DataFrame, received: str) -> DataFrame:
    """Check each received text against the manifest of the table that was sent.

    ``docs`` holds the rows as sent and, in the column named ``received``, the
    text that arrived. ``proof_sha256`` is the digest of all siblings of a row;
    ``folded_root`` is worked out from the received row and those siblings, and
    a row is ``verified`` if it equals the root. Nulls, repeated rows and empty
    tables: see ``row_proofs``.
    """
    arrived = leaf_digest([docs[received if c == "text" else c] for c in FIELDS])
    proofs = row_proofs(docs.withColumn("_arrived", arrived), "_arrived")
    proof = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return (proofs.withColumn("folded_root", folded_root(F.col("_arrived"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
