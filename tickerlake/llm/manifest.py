"""Hash trees over a dataset, with a proof for every row.

Each group of rows has its own tree: leaves in the order of their ids, eight
nodes to a run, and a digest for every run until one node remains. The groups'
last nodes form one more tree in the same way, and its last node is the root.

A leaf's place is found without sorting. The ids of a group are a bitmap, kept
as those 64-bit words that aren't empty and merged from all tasks. Above the
words lies a directory of how many rows come before each, counted within parts
of 65,536 entries and then for those parts, so no task needs a whole group. A
row's place is the count before its word plus the number of lower bits set in
it. Nodes then gather in runs by place, each in its slot.

Defined cases: a null group comes first; rows without an id count as having the
smallest id; rows that repeat an id are leaves of their own, in the order of
their digests; a table without rows has no tree and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import materialize

RUN_BITS = 3  # a run holds 2 ** 3 nodes
PART_BITS = 16  # directory entries counted together
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column | str) -> Column:
    """SHA-256 of texts or arrays of texts, one after the other, in lower-case hex digits."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row's values, each with its length in front, so that no two rows run together."""
    def field(value: Column) -> Column:
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))
    return digest(*[field((F.col(c) if isinstance(c, str) else c).cast("string")) for c in columns])


def _rows_before(counts: DataFrame, bits: int = 64) -> DataFrame:
    """(tree, at, before): rows of the tree in entries below ``at``, from (tree, at, n)."""
    part = F.shiftright("at", PART_BITS) if bits > PART_BITS else F.lit(0)
    inside = Window.partitionBy("tree", part).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    own = counts.select("tree", "at", part.alias("part"), F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("before"))
    if bits <= PART_BITS:
        return own.drop("part")
    parts = counts.groupBy("tree", part.alias("at")).agg(F.sum("n").alias("n"))
    above = _rows_before(parts, bits - PART_BITS).select("tree", F.col("at").alias("part"), F.col("before").alias("earlier"))
    return own.join(above, ["tree", "part"]).select("tree", "at", (F.col("before") + F.col("earlier")).alias("before"))


def place_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, digest, ...) with ``place``, from 0 within their tree, and the tree's ``size``.

    ``leaves`` is read several times, so it should be a stored table.
    """
    def shifted(ones: int) -> Column:
        return F.call_function("shiftleft", F.lit(ones).cast("long"), bit)

    at, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(63).cast("int")
    ids = leaves.groupBy("tree", "id").agg(F.count("*").alias("n"))
    repeated = F.struct(bit.alias("bit"), (F.col("n") - 1).alias("more"))
    words = ids.groupBy("tree", at.alias("at")).agg(
        F.bit_or(shifted(1)).alias("bits"), F.sum("n").alias("n"),
        F.collect_list(F.when(F.col("n") > 1, repeated)).alias("repeated"))
    words = materialize(words)
    sizes = words.groupBy("tree").agg(F.sum("n").alias("size"))
    directory = words.join(_rows_before(words.select("tree", "at", "n"), 64 - 6), ["tree", "at"]).join(sizes, "tree")

    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1))))
    copies = F.aggregate("repeated", F.lit(0).cast("long"), lambda n, r: n + F.when(r["bit"] < bit, r["more"]).otherwise(0))
    placed = (leaves.withColumn("at", at).join(directory.drop("n"), ["tree", "at"])
              .withColumn("place", F.col("before") + lower + copies)
              .withColumn("shared", F.exists("repeated", lambda r: r["bit"] == bit)))
    turns = Window.partitionBy("tree", "id").orderBy("digest")
    several = placed.where("shared").withColumn("place", F.col("place") + F.row_number().over(turns) - 1)
    return placed.where("not shared").unionByName(several).select(*[c for c in leaves.columns if c != "id"], "place", "size")


def _runs(nodes: DataFrame) -> DataFrame:
    """Runs of up to eight nodes, each in its slot, with the run's own digest and place."""
    slots = F.map_from_entries(F.collect_list(F.struct(
        F.col("place").bitwiseAND((1 << RUN_BITS) - 1).alias("slot"),
        F.struct(*[c for c in nodes.columns if c not in ("tree", "place", "size")]).alias("node"))))
    runs = nodes.groupBy("tree", F.shiftright("place", RUN_BITS).alias("place"),
                         F.shiftright(F.col("size") + (1 << RUN_BITS) - 1, RUN_BITS).alias("size")).agg(slots.alias("slots"))
    runs = runs.select("tree", "place", "size", F.transform(
        F.sequence(F.lit(0), F.size("slots") - 1), lambda slot: F.col("slots")[slot.cast("long")]).alias("nodes"))
    return runs.withColumn("digest", digest(F.transform("nodes", lambda n: n["digest"])))


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Levels of runs above ``nodes`` (tree, place, size, digest, ...), and each tree's (tree, depth, digest)."""
    levels: list[DataFrame] = []
    most = nodes.agg(F.max("size")).first()[0] or 0
    tops = None
    while True:
        ended = nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("depth"), "digest")
        tops = ended if tops is None else tops.unionByName(ended)
        if most <= 1:
            return levels, tops
        levels.append(materialize(_runs(nodes.where("size > 1"))))
        nodes = levels[-1].select("tree", "place", "size", "digest")
        most = -(-most >> RUN_BITS)


def prove(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node with its ``path``: per level, the digests to its left and to its right.

    ``tops`` has (tree, depth, path, ...); its path goes on above the tree, and its other columns are handed down.
    """
    handed = [c for c in tops.columns if c not in ("tree", "depth")]
    parents = None
    for depth in range(len(levels), 0, -1):
        begun = tops.where(F.col("depth") == depth).select("tree", F.lit(0).cast("long").alias("place"), *handed)
        parents = begun if parents is None else begun.unionByName(parents.select(begun.columns))
        runs = levels[depth - 1].select("tree", "place", "nodes").join(parents, ["tree", "place"])
        beside = F.struct(_joined(F.slice("nodes", F.lit(1), F.col("slot"))).alias("left"),
                          _joined(F.slice("nodes", F.col("slot") + 2, F.lit(1 << RUN_BITS))).alias("right"))
        parents = (runs.select("*", F.posexplode("nodes").alias("slot", "node"))
                   .withColumn("path", F.concat(F.array(beside), "path"))
                   .select("tree", (F.shiftleft("place", RUN_BITS) + F.col("slot")).alias("place"), *handed, "node.*"))
    alone = nodes.where("size = 1").drop("size").join(tops.where("depth = 0").drop("depth"), "tree")
    return alone if parents is None else alone.unionByName(parents)


def _joined(nodes: Column) -> Column:
    return F.concat_ws("", F.transform(nodes, lambda n: n["digest"]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def dataset_manifest(rows: DataFrame, group: Column, number: Column, leaf: Column, **more: Column) -> DataFrame:
    """Leaf, subroot, root and path of every row, with the columns in ``more``.

    ``group`` names the row's tree, ``number`` is its whole-numbered id there and ``leaf`` its digest.
    """
    smallest = F.lit(-(1 << 63)).cast("long")
    tree = F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group.cast("string")))
    leaves = materialize(rows.select(tree.alias("tree"), F.coalesce(number.cast("long"), smallest).alias("id"),
                                     leaf.alias("digest"), *[c.alias(name) for name, c in more.items()]))
    nodes = place_leaves(leaves)
    levels, tops = grow(nodes)
    # One row per group: their order needs a sort of the groups' names alone.
    groups = materialize(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "depth", "digest"))
    order = Window.partitionBy("tree").orderBy("name")
    last = groups.select("*", (F.row_number().over(order) - 1).cast("long").alias("place"),
                         F.count("*").over(Window.partitionBy("tree")).alias("size"))
    above, roots = grow(last)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    proven = prove(last, above, roots.select("tree", "depth", F.col("digest").alias("root"), no_path.alias("path")))
    tops = materialize(proven.select(F.col("name").alias("tree"), "depth", F.col("digest").alias("subroot"), "root", "path"))
    return prove(nodes, levels, tops).select(F.col("digest").alias("leaf"), "subroot", "root", "path", *more)


def manifest_report(docs: DataFrame) -> DataFrame:
    """A proof for every document, checked after lower-casing A-Z in the texts of every third one."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = [F.translate("text", upper, upper.lower()) if c == "text" else c for c in FIELDS]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    proofs = dataset_manifest(docs, F.col("lang"), F.col("doc_id"), row_digest(*FIELDS), doc_id=F.col("doc_id"),
                              found=F.when(chosen, row_digest(*altered)))
    beside = F.transform("path", lambda level: F.concat(level["left"], level["right"]))
    folded = proofs.select("doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"),
                           fold(F.coalesce("found", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
