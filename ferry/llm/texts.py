"""Shared pieces: Arrow passes over texts, bounded samples, durable intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ferry.session import shared_root

#: Bytes of text that a pass holds as Python objects at a time (one longer text is held alone).
CHUNK_BYTES = 2_000_000


def add_columns(df: DataFrame, schema: str, worker: Callable[[], Callable[..., list]],
                text: str = "text", use: tuple[str, ...] = (),
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``df`` with columns computed from whole texts in Arrow batches.

    ``worker`` runs once per task and returns a function from a list of texts (bytes in
    UTF-8, or None) to one list per column of ``schema``. A new column replaces an input
    column of the same name, whatever its case. The function also gets the columns ``use`` as
    lists, and the result drops them.
    """
    new = T.StructType.fromDDL(schema).fields
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema.fields if f.name.lower() not in names and f.name not in use]
    spare = "_text_to_read"
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = worker()
        for batch in batches:
            for part in _slices(batch, spare, chunk_bytes):
                texts = part.column(spare).to_pylist()
                others = [part.column(c).to_pylist() for c in use]
                columns = [c if isinstance(c, pa.Array) else pa.array(c, t)
                           for c, t in zip(compute(texts, *others), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(len(kept))), *columns],
                    names=[*(f.name for f in kept), *(f.name for f in new)])

    source = df.select(*(F.col(f"`{f.name}`") for f in kept),
                       F.col(text).cast("string").cast("binary").alias(spare), *use)
    return source.mapInArrow(run, T.StructType([*kept, *new]))


def _slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``most`` bytes of text."""
    start = size = 0
    for i, value in enumerate(batch.column(column)):
        size += len(value.as_buffer()) if value.is_valid else 0
        if size >= most:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def learnable(doc_id: str = "doc_id"):
    """True for the four fifths of documents that models may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def bounded_sample(df: DataFrame, by: str, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows for each value of ``by``, chosen by a hash of ``key``.

    The same rows are chosen on every run. Values with fewer rows are kept whole.
    """
    # These are the classes of a model that holds weights for each of them, so they are few.
    counts = F.broadcast(df.groupBy(by).agg((F.lit(float(rows)) / F.count("*")).alias("_share")))
    spread = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.join(counts, by).where(spread < F.col("_share")).drop("_share")


def excerpt(text: str, chars: int, pieces: int = 8) -> Column:
    """The text, or of one over ``chars`` characters as many in pieces spread evenly over it."""
    size, piece = F.length(text), chars // pieces
    starts = [(F.floor((size - piece) / (pieces - 1) * i) + 1).cast("int") for i in range(pieces)]
    spread = F.concat_ws(" ", *(F.substring(text, start, F.lit(piece)) for start in starts))
    return F.when(size > chars, spread).otherwise(F.col(text))


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    spark: SparkSession = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint()
