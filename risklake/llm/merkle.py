"""Merkle manifest of a dataset: one hash tree for each group of records, one tree over the groups.

A tree joins every ``FANOUT`` neighbouring nodes (the last run may be shorter) into their common hash
until one node is left.  Its nodes are kept as an append log in postorder, the order in which they are
completed: a node follows all nodes below it.  Aligned blocks of ``FANOUT ** HEIGHT`` nodes are whole
subtrees, so tasks build them side by side, and block roots are the leaves of the next round.  Where a
node stands in the log follows from the sizes of the subtrees before it.  A record's proof, the siblings
on its way to the root, is therefore read by position, without a search.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risklake.session import output_path

FANOUT = 3
#: Levels that one task builds at once; a block has at most ``FANOUT ** HEIGHT`` leaves.
HEIGHT = 5
BLOCK = FANOUT ** HEIGHT

PATH = "array<struct<left string, right string>>"


def digest(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


def record_digest(*values: Column | str) -> Column:
    """The hash of a record: every value as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def levels_above(count: int) -> int:
    """Levels over ``count`` leaves until one node is left."""
    height = 0
    while count > 1:
        count, height = -(-count // FANOUT), height + 1
    return height


@lru_cache(maxsize=1 << 14)
def log_position(level: int, index: int, count: int) -> int:
    """Place of a node in the postorder log of a tree over ``count`` leaves, from 0.

    Before it stand the nodes of its level and below up to its last leaf, and of each level above
    those subtrees that are complete before its first leaf.
    """
    first = index * FANOUT ** level
    end = min(first + FANOUT ** level, count)
    return (sum(-(-end // FANOUT ** l) for l in range(level + 1))
            + sum(first // FANOUT ** l for l in range(level + 1, levels_above(count) + 1)) - 1)


def append_log(leaves: list[str], height: int) -> list[str]:
    """The hashes of a tree's nodes in the order in which they are completed, with ``height`` levels over the leaves."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]

    def close(level: int) -> None:
        node = digest("".join(open_runs[level]))
        open_runs[level] = []
        log.append(node)
        open_runs[level + 1].append(node)

    for leaf in leaves:
        log.append(leaf)
        open_runs[0].append(leaf)
        level = 0
        while level < height and len(open_runs[level]) == FANOUT:
            close(level)
            level += 1
    for level in range(height):
        if open_runs[level]:
            close(level)
    return log


def siblings(log: list[str], at: int, count: int) -> list[dict[str, str]]:
    """For each level over leaf ``at``: the other nodes of its run, those before and those after it."""
    path = []
    for level in range(levels_above(count)):
        nodes = -(-count // FANOUT ** level)
        start = at - at % FANOUT
        run = [log[log_position(level, i, count)] for i in range(start, min(start + FANOUT, nodes))]
        path.append({"left": "".join(run[:at - start]), "right": "".join(run[at - start + 1:])})
        at //= FANOUT
    return path


def fold(leaf: str, path: list[dict[str, str]]) -> str:
    """The root that a leaf leads to with the siblings of its proof."""
    for level in path:
        leaf = digest(level["left"] + leaf + level["right"])
    return leaf


def numbered(records: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, from 0 within each group in the given order, and ``size``, the group's rows.

    Rows are sorted across tasks by range, so a group that holds most rows is spread over many tasks.
    Places are counted within each task and moved by what earlier tasks hold of the group.  The sorted
    rows are written first, for a repeated sort could cut the ranges elsewhere.
    """
    task = F.shiftright("row", 33)  # how monotonically_increasing_id numbers tasks
    placed = (records.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    tasks = placed.groupBy(group, task.alias("task")).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    by_group = Window.partitionBy(group)
    starts = tasks.select(group, "task", "first", F.sum("n").over(by_group).alias("size"),
                          (F.sum("n").over(by_group.orderBy("task")) - F.col("n")).alias("before"))
    return (placed.withColumn("task", task).join(starts, [group, "task"])
            .withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("row", "task", "first", "before"))


def build_blocks(nodes: DataFrame) -> DataFrame:
    """The logs of all aligned blocks: ``tree``, ``block``, ``size`` (the tree's nodes on this level), ``log``.

    ``nodes`` has ``tree``, ``place``, ``size`` and ``hash``.  The last hash of a log is the block's root.
    """
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        height = min(HEIGHT, levels_above(size))
        log = append_log(table["hash"].to_pylist(), height)
        return pa.table({"tree": table["tree"][:1], "block": pa.array([table["place"][0].as_py() // BLOCK], pa.int64()),
                         "size": pa.array([size], pa.int64()), "log": pa.array([log], pa.list_(pa.string()))})

    keyed = nodes.select("tree", "place", "size", "hash", F.floor(F.col("place") / BLOCK).alias("block"))
    return keyed.groupBy("tree", "block").applyInArrow(build, "tree string, block bigint, size bigint, log array<string>")


def block_siblings(log: list[str], at: int, count: int, size: int) -> list[dict[str, str]]:
    """The siblings of leaf ``at`` within its block of ``count`` leaves, up to the block's root.

    The last block of a larger tree may come down to one node before the others do; that node is then
    hashed alone, once for each level that is missing.
    """
    path = siblings(log, at, count)
    return path + [{"left": "", "right": ""}] * (min(HEIGHT, levels_above(size)) - len(path))


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """``tree``, ``place`` and ``path`` (all siblings on the way to the root) of each leaf of ``blocks``."""
    @F.arrow_udf(f"array<{PATH}>")
    def paths(logs: pa.Array, sizes: pa.Array, numbers: pa.Array, above: pa.Array) -> pa.Array:
        out = []
        for log, size, block, rest in zip(*(x.to_pylist() for x in (logs, sizes, numbers, above))):
            count = min(BLOCK, size - block * BLOCK)
            out.append([block_siblings(log, at, count, size) + rest for at in range(count)])
        return pa.array(out, pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))

    found = blocks.select("tree", "block", F.posexplode(paths("log", "size", "block", "above")).alias("at", "path"))
    return found.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("place"), "path")


def trees(leaves: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Build one tree for each ``tree`` of ``leaves`` (``tree``, ``place``, ``size``, ``hash``).

    Writes the logs of all blocks under ``path``, one folder for each round.  Returns the logs of the
    leaves' blocks with ``above`` (the siblings over each block's root), and each tree's ``root``.
    """
    rounds, nodes = [], leaves
    while not rounds or not nodes.where("size > 1").isEmpty():
        target = f"{path}/{len(rounds)}"
        build_blocks(nodes).write.parquet(target)
        rounds.append(leaves.sparkSession.read.parquet(target))
        nodes = rounds[-1].select("tree", F.col("block").alias("place"), F.element_at("log", -1).alias("hash"),
                                  F.ceil(F.col("size") / BLOCK).alias("size"))
    blocks = rounds[-1].withColumn("above", F.array().cast(PATH))
    for lower in reversed(rounds[:-1]):
        above = leaf_paths(blocks).select("tree", F.col("place").alias("block"), F.col("path").alias("above"))
        blocks = lower.join(above, ["tree", "block"])
    return blocks, nodes.select("tree", F.col("hash").alias("root"))


def verify_copies(records: DataFrame) -> DataFrame:
    """Build the manifest of ``records`` and check a received copy of each record against its root.

    ``records`` has ``group`` (a string or null), ``id`` (an integer), ``leaf`` (the record's digest) and
    ``received`` (the copy's digest).  Leaves stand in the order of ``id``, then ``leaf``; the groups' roots
    in the bytewise order of ``group``, null first.  Returns ``id``, ``leaf``, ``subroot`` (of the group),
    ``root`` (of all groups), ``proof_sha256`` (the hash of all siblings from the leaf to the root, left
    to right on each level), ``folded_root`` (where the copy leads with these siblings) and ``verified``.
    A repeated record is a leaf of its own each time.  No records give no rows.  The logs are written to
    the shared folder.
    """
    path = output_path(records.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree")  # null sorts first, and joins
    leaves = numbered(records.select(tree, "id", F.col("leaf").alias("hash"), "received"), "tree", "id", "hash", "received")
    blocks, subroots = trees(leaves, f"{path}/groups")
    groups = numbered(subroots.select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("root").alias("hash")), "all", "name")
    top, roots = trees(groups.withColumnRenamed("all", "tree"), f"{path}/all")
    root = (roots.first() or [None, None])[1]
    of_group = (groups.join(leaf_paths(top).drop("tree"), "place")
                .select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "path"))
    proven = (blocks.join(of_group, "tree")
              .select("tree", "block", "size", "log", "subroot", F.concat("above", "path").alias("above")))

    def check(rows: pa.Table, logs: pa.Table) -> pa.Table:
        rows, (block,) = rows.sort_by("place"), logs.to_pylist()
        proofs, folded = [], []
        for at, received in enumerate(rows["received"].to_pylist()):
            way = block_siblings(block["log"], at, len(rows), block["size"]) + block["above"]
            proofs.append(digest("".join(level["left"] + level["right"] for level in way)))
            folded.append(fold(received, way))
        return pa.table({"id": rows["id"], "leaf": rows["hash"], "subroot": [block["subroot"]] * len(rows),
                         "proof_sha256": proofs, "folded_root": folded})

    keyed = leaves.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")
    checked = keyed.cogroup(proven.groupBy("tree", "block")).applyInArrow(
        check, "id bigint, leaf string, subroot string, proof_sha256 string, folded_root string")
    return checked.select("id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                          (F.col("folded_root") == root).alias("verified"))
