"""A Merkle manifest of a table: one root digest that vouches for every row.

Rows are the leaves of a tree for each source, in the order of their ids, and the sources' roots
are the leaves of one more tree. A tree is cut into blocks of 16**3 leaves. The builder of a block
takes its leaves in order and appends each node to the block's log as soon as it is complete: in
postorder. A block's root is a leaf of the block above it.

As all but the last runs of a tree are full, the position of any node in its log follows from the
number of leaves alone. So a proof is read from the logs without storing any link between nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ferry.llm.texts import durable

#: Children of a node.
FAN = 16
#: Levels of nodes above the leaves of a block.
LEVELS = 3
#: Up to so many trees, their sizes are sent to every executor; more are joined by a shuffle.
BROADCAST_TREES = 50_000

Path = list[tuple[str, str]]  # digests left and right of the own node, level by level
PATH = "array<struct<before: string, after: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(leaves: int, levels: int = LEVELS) -> int:
    """Levels above the leaves of a block, in a tree with so many leaves at the block's level."""
    return next((h for h in range(levels) if FAN ** h >= leaves), levels)


def append_log(leaves: list[str], top: int) -> list[str]:
    """The nodes over ``leaves`` up to level ``top``, each once it is complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(top + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(digest("".join(run)), level + 1)

    for leaf in leaves:
        add(leaf, 0)
        level = 0
        while level < top and len(runs[level]) == FAN:
            close(level)
            level += 1
    for level in range(top):
        if runs[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int, top: int) -> int:
    """Place in the log of a node: the ``index``-th of its level over ``leaves`` leaves.

    Before a node stand those of all levels that its last leaf completes, but for its own ancestors.
    """
    last = min((index + 1) * FAN ** level, leaves)
    return sum(-(-last // FAN ** i) for i in range(top + 1)) - 1 - (top - level)


def paths(log: list[str], leaves: int, top: int) -> Iterator[Path]:
    """For each leaf of a block, the digests beside its branch up to the block's root."""
    levels = [[log[position(level, i, leaves, top)] for i in range(-(-leaves // FAN ** level))]
              for level in range(top)]
    for leaf in range(leaves):
        path = []
        for level, nodes in enumerate(levels):
            own = leaf // FAN ** level
            first = own // FAN * FAN
            path.append(("".join(nodes[first:own]), "".join(nodes[own + 1:first + FAN])))
        yield path


def fold(node: str, path: Path) -> str:
    """The root that follows from a leaf and the digests beside its branch."""
    for before, after in path:
        node = digest(before + node + after)
    return node


def leaf_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row's values, each with its length in bytes before it; null is a hyphen."""
    text = [value.cast("string") for value in columns.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text)).cast("binary"), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with _index (from 0) in ``order`` within their ``tree``, and _leaves: the tree's size.

    Rows are sorted over all tasks. A tree may span any number of them.
    """
    keys = [tree, *order]
    rows = durable(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)  # such an id is the task's number and the row's place in it
    sizes = sorted(rows.groupBy(task.alias("task")).count().collect())  # one row for each task
    starts = accumulate([n for _, n in sizes], initial=0)
    offsets = rows.sparkSession.createDataFrame(
        [(t, start) for (t, _), start in zip(sizes, starts)], "_task long, _start long")
    placed = rows.join(F.broadcast(offsets), task == F.col("_task")).withColumn(
        "_at", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_task", "_start")
    trees = durable(placed.groupBy(tree).agg(F.min("_at").alias("_first"), F.count("*").alias("_leaves")))
    if trees.count() <= BROADCAST_TREES:
        trees = F.broadcast(trees)
    return placed.join(trees, tree).withColumn("_index", F.col("_at") - F.col("_first")).drop("_at", "_first")


def build_blocks(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Logs of all blocks over ``nodes`` (_tree, _index, _leaves, leaf, item), lowest tier first.

    Each tier has _tree, _index and _leaves of its blocks, their items in order and their log. In the
    last tier every tree is one block, whose root is the tree's.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for leaves, total in zip(batch["leaves"].to_pylist(), batch["_leaves"].to_pylist(), strict=True):
                logs.append(append_log(leaves, height(total, levels)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("_tree", "_index", "_leaves", "items")), pa.array(logs, pa.list_(pa.string()))],
                names=["_tree", "_index", "_leaves", "items", "log"])

    size = FAN ** levels
    tiers = []
    while True:
        item = nodes.schema["item"].dataType.simpleString()
        blocks = nodes.groupBy("_tree", F.floor(F.col("_index") / size).alias("_block"), "_leaves").agg(
            F.sort_array(F.collect_list(F.struct("_index", "leaf", "item"))).alias("rows"))
        tiers.append(durable(blocks.select(
            "_tree", F.col("_block").alias("_index"), "_leaves", F.col("rows.item").alias("items"),
            F.col("rows.leaf").alias("leaves")).mapInArrow(
                build, f"_tree string, _index long, _leaves long, items array<{item}>, log array<string>")))
        if tiers[-1].where(F.col("_leaves") > size).isEmpty():
            return tiers
        nodes = tiers[-1].select(
            "_tree", "_index", F.ceil(F.col("_leaves") / size).alias("_leaves"),
            F.element_at("log", -1).alias("leaf"), F.col("_index").alias("item"))


@dataclass(frozen=True)
class Manifest:
    """Logs of the trees of all sources and of the tree over them, and its root (None without rows)."""

    root: str | None
    rows: list[DataFrame]
    sources: list[DataFrame]
    levels: int


def build_manifest(rows: DataFrame, keep: tuple[str, ...] = (), levels: int = LEVELS) -> Manifest:
    """The manifest of ``rows`` (doc_id, source, leaf), where leaf is a row's digest.

    Leaves stand in the order of doc_id, those without one first and equal ids by digest. Sources stand
    in the order of their bytes in UTF-8, rows without a source first. The columns ``keep`` stay with
    the rows for those who read proofs; others are dropped. A block has 16**levels leaves.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_tree"),
        "doc_id", "leaf", F.struct("doc_id", *keep).alias("item"))
    tiers = build_blocks(numbered(leaves, "_tree", ["doc_id", "leaf"]), levels)
    subroots = tiers[-1].select(F.lit("").alias("_tree"), F.element_at("log", -1).alias("leaf"),
                                F.col("_tree").alias("item"))
    over = build_blocks(numbered(subroots, "_tree", ["item"]), levels)
    top = over[-1].select(F.element_at("log", -1)).first()
    return Manifest(top and top[0], tiers, over, levels)


def read_proofs(manifest: Manifest, schema: str, read: Callable[[dict, str, str, Path], tuple]) -> DataFrame:
    """One row of ``schema`` for each row of the manifest.

    ``read`` makes it from the row's doc_id and kept columns, its leaf, the root of its source and the
    digests beside its branch up to the root. Paths are followed from the top down, so a node is looked
    up once for all the leaves below it.
    """
    spark = manifest.rows[0].sparkSession
    branch = "_tree string, _index long, subroot string, path " + PATH
    above = spark.createDataFrame([("", 0, None, [])], branch)
    for tier in reversed(manifest.sources[1:]):
        above = _below(tier, manifest.levels, above, branch, lambda block, index, leaf, path: (block["_tree"], index, None, path))
    above = _below(manifest.sources[0], manifest.levels, above, branch, lambda block, source, leaf, path: (source, 0, leaf, path))
    for tier in reversed(manifest.rows[1:]):
        above = _below(tier, manifest.levels, above, branch,
                       lambda block, index, leaf, path: (block["_tree"], index, block["subroot"], path))
    return _below(manifest.rows[0], manifest.levels, above, schema,
                  lambda block, row, leaf, path: read(row, leaf, block["subroot"], path))


def _below(blocks: DataFrame, levels: int, above: DataFrame, schema: str, read: Callable) -> DataFrame:
    """A row for each leaf of ``blocks``; ``above`` has the paths of the blocks' roots."""
    target = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                upper = [(p["before"], p["after"]) for p in block["path"]]
                top, items = height(block["_leaves"], levels), block["items"]
                found = [read(block, item, block["log"][position(0, place, len(items), top)], [*path, *upper])
                         for place, (item, path) in enumerate(
                             zip(items, paths(block["log"], len(items), top), strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found), target.types, strict=True)],
                    schema=target)

    return blocks.join(above, ["_tree", "_index"]).mapInArrow(run, schema)


def check_rows(manifest: Manifest, claimed: str) -> DataFrame:
    """Whether each row still is what the manifest vouches for.

    ``claimed`` is a kept column with the digest of the row as it is now. Returns doc_id, leaf, subroot,
    root, proof_sha256 (the digest of all digests beside the row's branch), folded_root (what follows
    from the claimed digest) and verified.
    """
    root = manifest.root

    def read(row: dict, leaf: str, subroot: str, path: Path) -> tuple:
        folded = fold(row[claimed], path)
        proof = digest("".join([before + after for before, after in path]))
        return row["doc_id"], leaf, subroot, root, proof, folded, folded == root

    doc_id = manifest.rows[0].schema["items"].dataType.elementType["doc_id"].dataType.simpleString()
    return read_proofs(manifest, f"doc_id {doc_id}, leaf string, subroot string, root string, "
                                 "proof_sha256 string, folded_root string, verified boolean", read)


def tampered_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Check every document against the manifest, after the capitals of a fifth of them were lost."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = leaf_digest(columns)
    return check_rows(build_manifest(docs.select(
        "doc_id", "source", leaf.alias("leaf"),
        F.when(hit, leaf_digest(columns | {"text": lowered})).otherwise(leaf).alias("now")), keep=("now",)), "now")
