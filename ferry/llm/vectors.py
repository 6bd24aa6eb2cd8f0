"""Near-duplicate embeddings by an exact comparison of blocks.

Vectors of one label and length are dealt to cells, each to the sampled pivot that it is nearest to,
and cells are cut into blocks of bounded size. Two blocks are compared vector by vector, in double
precision. Only vectors that can reach the other's cell take part: one that lies further from the
plane halfway between both pivots than near duplicates lie apart has none beyond it. So no link is
missed, and no task grows with the table or with a group of near duplicates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.texts import durable

COSINE = 0.98
#: Vectors for each pivot, about the most pivots, and about the most vectors of a block.
CELL_ROWS = 2048
MAX_PIVOTS = 4096
BLOCK_ROWS = 4096
#: Vectors that are compared with a block, or with the pivots, at a time.
STEP = 512


def compare(left: np.ndarray, right: np.ndarray, cosine: float, same: bool) -> np.ndarray:
    """Whether each vector of ``left`` links with each of ``right``; each pair once if they're the ``same``."""
    links = np.empty((len(left), len(right)), bool)
    for at in range(0, len(left), STEP):
        near = left[at:at + STEP] @ right.T >= cosine
        links[at:at + STEP] = np.triu(near, at + 1) if same else near
    return links


def join_links(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of ``links`` the first row that links lead to, -1 without links."""
    across = np.ascontiguousarray(links.T)
    of_row, of_column = np.full(len(links), -1), np.full(len(across), -1)
    for first in np.flatnonzero(links.any(1)):
        front = np.array([first] if of_row[first] < 0 else [], int)
        of_row[front] = first
        while len(front):
            columns = np.flatnonzero(links[front].any(0) & (of_column < 0))
            of_column[columns] = first
            front = np.flatnonzero(across[columns].any(0) & (of_row < 0))
            of_row[front] = first
    return of_row, of_column


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row for each row of ``vectors`` (vec_id, embedding, label) with its links.

    n_links: other vectors with a cosine of ``cosine`` or more; component_id: the smallest
    vec_id reachable by links, itself included; kept: whether that is the row's own. Only vectors of
    equal label link. Without a label, and as vectors that are null, empty, zero or hold a null, NaN
    or infinite number, rows link with nothing. Equal vectors are compared once. Repeated rows
    count as vectors of their own. Vectors of different lengths never link. Other columns aren't read.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = F.coalesce(F.col("label").isNotNull() & (squares > 0) & (squares < float("inf")), F.lit(False))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label",
                          usable.alias("usable"))
    valid = rows.where("usable")
    classes = durable(valid.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).select(
        "*", F.monotonically_increasing_id().alias("key"), F.xxhash64("label", F.size("embedding")).alias("kind")))

    def find(part: pd.DataFrame) -> pd.DataFrame:
        same = part.low.iat[0] == part.high.iat[0]
        left, right = part[part.block == part.low], part[part.block == part.high]
        out = pd.DataFrame({"key": [], "others": [], "root": []}, dtype="int64")
        if left.empty or right.empty:
            return out
        links = compare(_unit(left.embedding), _unit(right.embedding), cosine, same)
        if not links.any():
            return out
        keys, ahead, behind = left.key.to_numpy(), [], np.zeros(len(right), np.int64)
        for at in range(0, len(left), STEP):
            ahead.append(links[at:at + STEP] @ right.copies.to_numpy())
            behind += left.copies.to_numpy()[at:at + STEP] @ links[at:at + STEP]
        found = pd.DataFrame({"key": np.concatenate([keys, right.key]), "others": np.concatenate([*ahead, behind]),
                              "root": np.concatenate(join_links(links))})
        found = found[found.root >= 0]
        return found.assign(root=keys[found.root])

    found = durable(_pairs_of_blocks(classes, cosine).groupBy("kind", "low", "high").applyInPandas(
        find, "key long, others long, root long"))
    groups = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    classes = (classes.join(found.groupBy("key").agg(F.sum("others").alias("others")), "key", "left")
               .join(groups, F.col("key") == F.col("node"), "left")
               .withColumn("component", F.coalesce("component", "key")))
    classes = classes.join(classes.groupBy("component").agg(F.min("id").alias("component_id")), "component").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    linked = valid.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _pairs_of_blocks(classes: DataFrame, cosine: float) -> DataFrame:
    """``classes`` with their block, once for each pair of blocks (low, high) that they take part in."""
    share = min(1 / CELL_ROWS, MAX_PIVOTS / max(1, classes.count()))
    spread = F.pmod(F.xxhash64(F.lit("pivot"), "embedding"), F.lit(1 << 30)) / float(1 << 30)
    pivots: dict[int, list] = {}
    for row in classes.where(spread < share).select("kind", "embedding").collect():
        pivots.setdefault(row.kind, []).append(row.embedding)
    # About MAX_PIVOTS vectors, whatever the number of rows.
    shared = classes.sparkSession.sparkContext.broadcast({k: np.array(v) for k, v in pivots.items()})
    apart = np.sqrt(max(0.0, 2 - 2 * cosine))

    def deal(parts):
        units = {k: v / np.linalg.norm(v, axis=1, keepdims=True) for k, v in shared.value.items()}
        for part in parts:
            for at in range(0, len(part), STEP):
                for kind, rows in part.iloc[at:at + STEP].groupby("kind"):
                    if kind not in units:
                        yield rows.assign(cell=0, reach=[[0]] * len(rows))
                        continue
                    close = _unit(rows.embedding) @ units[kind].T
                    cell = close.argmax(1)
                    between = np.sqrt(np.maximum(0, 2 - 2 * units[kind][cell] @ units[kind].T))
                    # The distance from the plane, times that between the pivots; rounding loses no vector.
                    reach = close.max(1, keepdims=True) - close <= apart * between + 1e-6
                    yield rows.assign(cell=cell, reach=[np.flatnonzero(r) for r in reach])

    columns = classes.select("kind", "key", "copies", "embedding")
    placed = durable(columns.mapInPandas(
        deal, "kind long, key long, copies long, embedding array<double>, cell long, reach array<long>"))
    # Cells of more than one block: fewer than one for each BLOCK_ROWS vectors.
    large = placed.groupBy("kind", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    own = F.broadcast(large)
    other = F.broadcast(large.select("kind", F.col("cell").alias("to"), F.col("blocks").alias("to_blocks")))
    number = lambda cell, block: F.col(cell) * (1 << 32) + block
    return (placed.join(own, ["kind", "cell"], "left")
            .withColumn("block", number("cell", F.pmod(F.xxhash64("key"), F.coalesce("blocks", F.lit(1)))))
            .select("kind", "key", "copies", "embedding", "block", F.explode("reach").alias("to"))
            .join(other, ["kind", "to"], "left")
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("to_blocks", F.lit(1)) - 1)))
            .withColumn("with", number("to", F.col("with")))
            .select("kind", "key", "copies", "embedding", "block",
                    F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return near_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"))
