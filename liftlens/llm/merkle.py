"""A manifest that proves what a dataset held: hash trees over groups and one over the groups.

Every row is a leaf. The leaves of a group, in order, are hashed in pairs until one node is
left, the group's subroot; the subroots are hashed in pairs in the same way to the root. A
row's path holds the sibling of every node between it and the root. Whoever has the root can
check a row with its path alone; any change of the row gives another root.

Paths are found by pointer jumping. At first every node knows the sibling it needs to reach
its parent. Then each node appends the path of the ancestor it has reached, so every join
doubles the distance, and a tree of a billion leaves takes five joins. Only ancestors that
a later join needs are kept: every second level, then every fourth, and so on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.llm.common import stage
from liftlens.llm.components import join_skewed
from liftlens.llm.numbering import number_rows

#: Levels hashed in one pass; a task then holds 2 ** LEVELS digests of a tree at a time.
LEVELS = 10
PATH = "array<struct<before:boolean,sibling:binary>>"


def tagged(value: Column) -> Column:
    """A value as text that no other value gives: its length in bytes, a colon and the value,
    or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The leaf of a row: SHA-256 over its tagged values, as lower-case hex."""
    return F.sha2(F.concat(*map(tagged, values)), 256)


def _hex(step: Column) -> Column:
    return F.lower(F.hex(step["sibling"]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with its path: the manifest's root only if the row is what
    it was."""
    def up(node: Column, step: Column) -> Column:
        other = F.coalesce(_hex(step), F.lit(""))
        return F.sha2(F.when(step["before"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, leaf, up)


def path_digest(path: Column) -> Column:
    """SHA-256 over the siblings of a path, as lower-case hex."""
    return F.sha2(F.array_join(F.transform(path, _hex), ""), 256)


def prove_rows(rows: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` and ``path`` (from leaf to root).

    ``leaf`` names the column with each row's digest (see ``row_digest``). All other columns
    are kept and travel with the leaves, so select few and short ones. Columns that have the
    name of a result are replaced. Groups are ordered by their value's text and rows by ``order``, nulls
    first; a null group is a group of its own. Rows that are equal in ``order`` follow their
    digests, so equal rows are leaves side by side. A single leaf is its group's subroot, and
    a single subroot is the root, with an empty path. An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(tagged(F.col(group)).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    proved, subroots = _prove(stage(leaves, "leaves"))
    name = F.when(F.col("tree") != "-", F.substr("tree", F.instr("tree", F.lit(":")) + 1))
    groups = subroots.select(F.lit("all").alias("tree"), name.alias("key"), "digest", F.struct("tree", "digest").alias("row"))
    tops, root = _prove(stage(groups, "groups"))
    tops = stage(tops.crossJoin(F.broadcast(root.select(F.col("digest").alias("root")))).select(
        "row.tree", F.col("row.digest").alias("subroot"), "root", F.col("path").alias("upper")), "subroots")
    return join_skewed(proved, tops, "tree").select("row.*", "subroot", "root", F.concat("path", "upper").alias("path"))


def _prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves (``tree``, ``row``) with their ``path`` in their tree, and the trees' roots
    (``tree``, ``digest``)."""
    placed = number_rows(leaves, "tree", F.col("key").asc(), F.col("digest").asc())
    height = F.when(F.col("group_size") > 1, F.length(F.bin(F.col("group_size") - 1))).otherwise(0)
    level = placed.select("tree", height.alias("height"), "position", "digest", "row")
    top = placed.agg(F.max(height)).first()[0] or 0
    built = []
    for base in range(0, max(top, 1), LEVELS):
        built.append(stage(_hash_levels(level, base), "tree"))
        level = built[-1].filter((F.col("level") == base + LEVELS) & (F.col("height") > F.col("level")))
    nodes = reduce(DataFrame.unionByName, built)
    roots = nodes.filter(F.col("level") == F.col("height")).select("tree", "digest")

    steps = F.when(F.col("step").isNull(), F.array().cast(PATH)).otherwise(F.array("step"))
    leaves = built[0].filter("level = 0").select("tree", "level", "position", "row", steps.alias("path"))
    inner = nodes.filter("level > 0 and step is not null").select("tree", "level", "position", steps.alias("path"))
    reach = 1
    while reach < top:
        halfway = inner.filter(F.col("level") % (2 * reach) == reach)
        leaves = _jump(leaves, halfway.filter(F.col("level") == reach), reach)
        if 2 * reach < top:
            inner = stage(_jump(inner.filter(F.col("level") % (2 * reach) == 0), halfway, reach), "jumps")
        reach *= 2
    return leaves.select("tree", "row", "path"), roots


def _jump(nodes: DataFrame, ancestors: DataFrame, reach: int) -> DataFrame:
    """Nodes whose path reaches ``reach`` levels up, with the path of the ancestor there."""
    above = ancestors.select(F.col("tree").alias("_tree"), F.col("level").alias("_level"), F.col("position").alias("_position"), F.col("path").alias("_path"))
    meet = ((F.col("tree") == F.col("_tree")) & (F.col("level") + reach == F.col("_level"))
            & (F.shiftright("position", reach) == F.col("_position")))
    path = F.concat("path", F.coalesce("_path", F.array().cast(PATH)))
    return nodes.join(above, meet, "left").select(*[c for c in nodes.columns if c != "path"], path.alias("path"))


def _hash_levels(nodes: DataFrame, base: int) -> DataFrame:
    """Nodes of level ``base`` and of up to ``LEVELS`` levels above, each with the ``step`` to
    its parent. The last level's nodes have none yet: the next pass finds their siblings."""
    blocks = nodes.groupBy("tree", "height", F.shiftright("position", LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("members"))
    rounds = F.slice(F.array(*map(F.lit, range(LEVELS))), 1, F.least(F.col("height") - base, F.lit(LEVELS)))

    def parents(level: Column) -> Column:
        pair = lambda i: F.sha2(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256)
        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1)), pair)

    levels = F.aggregate(rounds, F.array(F.col("members.digest")), lambda grown, _: F.concat(grown, F.array(parents(F.element_at(grown, -1)))))

    def entries(level: Column, up: Column) -> Column:
        def entry(digest: Column, i: Column) -> Column:
            step = F.struct((i % 2 == 1).alias("before"), F.unhex(F.get(level, i.bitwiseXOR(F.lit(1)))).alias("sibling"))
            return F.struct(
                (up + base).alias("level"),
                (F.call_function("shiftleft", F.col("block"), LEVELS - up) + i).alias("position"),
                digest.alias("digest"),
                F.when(up < F.size("rounds"), step).alias("step"),
                F.when(up == 0, F.get(F.col("members.row"), i)).alias("row"))

        return F.transform(level, entry)

    grown = blocks.withColumn("rounds", rounds).withColumn("levels", levels)
    return grown.select("tree", "height", F.inline(F.flatten(F.transform("levels", entries))))
