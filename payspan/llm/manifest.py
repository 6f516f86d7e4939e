"""A Merkle manifest: one hash that proves every document of a dataset, and a proof for each.

Documents are the leaves of a tree per source; the sources' roots are the leaves of one more tree.
A node carries the interval of leaf numbers it covers.  Up the tree, ``FAN`` neighbours at a time
become one node.  Down the tree, every node is joined with the one above whose interval contains its own,
found by the bucket that the interval's start falls into at that level.  What the parent's interval
covers besides the node's own are the siblings, and their hashes, level by level, prove the leaf.

Each level is a third of the one below and nodes meet in threes, so a source may hold any share of
all rows.  Only hashes are shuffled, never texts.

Defined cases: null columns have a mark of their own, so null and empty text differ; documents
without a source are a tree of their own, the first; rows equal in their id are ordered by
hash; an empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.tables import documents, stored, whole_row
from payspan.operators.ordering import with_position

#: Nodes that become one.
FAN = 3
JOB = "manifest"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of the columns' values, each led by its length in bytes; null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf's hash and the hashes beside its ``path``."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda own, beside: F.sha2(F.concat(beside["left"], own, beside["right"]), 256))


def path_hash(path: Column | str) -> Column:
    """SHA-256 of all hashes of a ``path``, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _bucket(level: int) -> Column:
    """The number of the node of ``level`` whose interval holds ``low``."""
    return F.floor(F.col("low") / F.lit(FAN**level)) if level else F.col("low")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level (tree, n, low, high, hash, family), leaves first; a tree ends with the level that has one node."""
    leaves_only = leaves.select("tree", "n", "low", (F.col("low") + 1).alias("high"), "hash")
    largest, levels = leaves.agg(F.max("n")).first()[0] or 0, [leaves_only]
    while FAN ** (len(levels) - 1) < largest:
        below = levels[-1].where(F.col("n") > FAN ** (len(levels) - 1))
        family = F.array_sort(F.collect_list(F.struct("low", "high", "hash")))
        nodes = below.groupBy("tree", "n", _bucket(len(levels)).alias("bucket")).agg(family.alias("family"))
        hashes = F.array_join(F.transform("family", lambda child: child["hash"]), "")
        levels.append(stored(nodes.select(
            "tree", "n", F.col("family")[0]["low"].alias("low"), F.element_at("family", -1)["high"].alias("high"),
            F.sha2(hashes, 256).alias("hash"), "family",
        ), JOB))
    return levels


def with_paths(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``top``, the hash of their tree, and ``path``, the hashes beside them on the way up.

    ``leaves`` has the columns tree, n (the tree's leaves), low (the leaf's number) and hash, and any others.
    """
    levels = _levels(leaves)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    above = None
    for level in reversed(range(len(levels))):
        nodes = levels[level] if level else leaves.withColumn("high", F.col("low") + 1)
        tops = nodes.where(F.col("n") <= FAN**level).withColumns({"top": F.col("hash"), "path": nothing})
        if above is not None:
            bucket = _bucket(level + 1)
            parents = above.select(
                F.col("tree").alias("in_tree"), bucket.alias("in_bucket"), F.col("low").alias("from"), F.col("high").alias("to"),
                "family", "top", F.col("path").alias("rest"),
            )
            contained = (F.col("tree") == F.col("in_tree")) & (bucket == F.col("in_bucket")) & (F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to"))
            own = nodes.where(F.col("n") > FAN**level).withColumnRenamed("family", "own_family")
            inner = own.join(parents, contained)
            hashes = lambda covered: F.array_join(F.transform(F.filter("family", covered), lambda node: node["hash"]), "")
            beside = F.struct(
                hashes(lambda node: node["high"] <= F.col("low")).alias("left"), hashes(lambda node: node["low"] >= F.col("high")).alias("right")
            )
            inner = inner.withColumn("path", F.concat(F.array(beside), "rest")).drop("family", "in_tree", "in_bucket", "from", "to", "rest")
            tops = tops.unionByName(inner.withColumnRenamed("own_family", "family"))
        above = tops
    return above.drop("high")


def manifest(rows: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """``row`` (a row of ``rows``, which has its hash in ``leaf``) with ``subroot``, ``root`` and ``path``.

    ``group`` names the column that a tree is built for each value of, ``order`` the one that orders its leaves.
    """
    keyed = rows.select(whole_row(rows).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("hash"))
    placed = with_position(keyed, ["group", "order", "hash"])
    trees = stored(placed.groupBy("group").agg(F.min("Position").alias("tree"), F.count(F.lit(1)).alias("n")), JOB)
    leaves = placed.join(trees, placed["group"].eqNullSafe(trees["group"])).select(
        "row", "tree", "n", (F.col("Position") - F.col("tree")).alias("low"), "hash"
    )
    leaves = with_paths(stored(leaves, JOB))
    # The sources' own tree: its leaves are in the order in which the sources' leaves begin.
    tops = with_position(leaves.where("low = 0").select(F.col("tree").alias("of"), F.col("top").alias("hash")), ["of"])
    n = trees.count()
    tops = tops.select("of", F.lit(0).alias("tree"), F.lit(n).alias("n"), (F.col("Position") - 1).alias("low"), "hash")
    tops = stored(with_paths(stored(tops, JOB)).select(F.col("of").alias("tree"), F.col("top").alias("root"), F.col("path").alias("upper")), JOB)
    return leaves.join(tops, "tree").select("row", F.col("top").alias("subroot"), "root", F.concat("path", "upper").alias("path"))


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and whether each still proves the root after a change.

    The change, made to the documents whose id has an even CRC-32, deletes the text's line ends.  It
    goes unnoticed only where there are none.
    """
    docs = documents(spark, root)
    columns = ["doc_id", "source", "lang", "n_chars"]
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(2)) == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", row_hash(*columns, "text").alias("leaf"), row_hash(*columns, text).alias("found"))
    proven = manifest(rows).select(
        "row.doc_id", "row.leaf", "subroot", "root", path_hash("path").alias("proof_sha256"), folded("row.found", "path").alias("folded_root")
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
