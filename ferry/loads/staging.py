"""Source rows kept once in key order, so that a batched copy reads each row range once.

A source is seldom stored in key order, so finding and reading every batch in it would scan it as
many times as there are batches. Here the rows to copy are sorted by part and key into Parquet
files of their own; the key range and row count of each file then tell which few files hold the
next batch of a part.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.identifiers import col
from ferry.sources.fs import remove_folder


class StagedRows:
    """``rows`` sorted by their ``part`` column and ``key`` in a new folder ``path``."""

    def __init__(self, rows: DataFrame, key: str, part: str, path: str):
        self.spark, self.path = rows.sparkSession, path
        # The hash spreads the rows of one very common key over many files.
        order = [col(part), col(key), F.xxhash64(*[col(c) for c in rows.columns])]
        rows.repartitionByRange(*order).sortWithinPartitions(*order[:2]).write.parquet(path)
        self.rows = self.spark.read.schema(rows.schema).parquet(path)
        ranges = self.rows.groupBy(col(part).alias("part"), F.input_file_name().alias("file")).agg(
            F.min(col(key)).alias("low"), F.max(col(key)).alias("high"), F.count(F.lit(1)).alias("n"))
        self._ranges: dict[int, deque] = {}
        for r in sorted(ranges.collect(), key=lambda r: (r["part"], r["low"], r["high"])):
            name = r["file"].rsplit("/", 1)[-1]
            self._ranges.setdefault(r["part"], deque()).append((r["low"], r["high"], r["n"], name))

    def reach(self, part: int, after: int, size: int) -> int | None:
        """A key up to which ``size`` rows of the part, or all that are left, follow ``after``.

        None when no row follows. ``after`` must not go down from one call to the next.
        """
        ranges = self._ranges.get(part, deque())
        while ranges and ranges[0][1] <= after:
            ranges.popleft()
        top, seen = None, 0
        for low, high, n, _ in ranges:
            top = high if top is None else max(top, high)
            seen += n if low > after else 0
            if seen >= size:
                break
        return top

    def up_to(self, tops: dict[int, int]) -> DataFrame:
        """The rows of the files that hold keys up to the top of their part and that ``reach`` hasn't passed."""
        files = {name for part, top in tops.items() for low, _, _, name in self._ranges.get(part, ()) if low <= top}
        return self.spark.read.schema(self.rows.schema).parquet(*[f"{self.path}/{name}" for name in sorted(files)])

    def remove(self) -> None:
        """Delete the folder that this object wrote."""
        remove_folder(self.spark, self.path)
