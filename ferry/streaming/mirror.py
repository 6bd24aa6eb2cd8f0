"""Mirror a stream of row versions: a target that shows each key's current version.

A version may arrive after a later one, and a key whose current version is unwanted must stay hidden
when an older version comes in. So the mirror remembers the latest version of every key, wanted or not,
and readers leave out the unwanted ones.

Each micro-batch writes a folder and then publishes it by one small file. Batch n also takes in the
batches before it, as many as the largest power of two that divides n. Readers therefore merge at most
log2(n) folders, and a row is rewritten at most log2(n) times, however large the mirror grows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferry.functions.identifiers import col
from ferry.loads.warehouse import Warehouse
from ferry.operators.columns import convert_columns, templates_of
from ferry.operators.rows import condition_column, latest_row_per_key
from ferry.sources.fs import list_names, publish_text, read_text
from ferry.spec import TableDecl
from ferry.streaming.sync import StreamLedger

WANTED = "__wanted"  # whether a version passes the mirror's condition


class Mirror:
    """The stored versions of one mirrored target, by ``key`` and ``version``."""

    def __init__(self, warehouse: Warehouse, target: str, key: str, version: str):
        self.warehouse, self.key, self.version = warehouse, key, version
        self.root = f"{warehouse.root}/mirrors/{target}"

    def published(self) -> dict[int, str]:
        """File name of each published batch, numbered from 1."""
        names = [n for n in list_names(self.warehouse.spark, f"{self.root}/batches") if not n.startswith(".")]
        return {int(n.split("-")[0]): n for n in reversed(names)}

    def _folders(self, published: dict[int, str], above: int = 0) -> list[str]:
        """Folders that together hold all published batches with a number over ``above``."""
        out, last = [], max(published, default=0)
        while last > above:
            batch = json.loads(read_text(self.warehouse.spark, f"{self.root}/batches/{published[last]}"))
            out.append(f"{self.root}/versions/{batch['folder']}")
            last = max((n for n in published if n <= batch["after"]), default=0)
        return out

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_row_per_key(rows, self.key, self.version).drop("versions")

    def add(self, number: int, rows: DataFrame) -> None:
        """Publish a micro-batch of versions, merged with some of the batches before it."""
        after = number - (number & -number)
        earlier = self._folders({n: f for n, f in self.published().items() if n < number}, after)
        if earlier:
            rows = rows.unionByName(self.warehouse.spark.read.schema(rows.schema).parquet(*earlier))
        folder = uuid.uuid4().hex
        self._latest(rows).write.parquet(f"{self.root}/versions/{folder}")
        publish_text(self.warehouse.spark, f"{self.root}/batches/{number:012d}-{folder}.json",
                     json.dumps({"folder": folder, "after": after}))

    def read(self, schema: T.StructType) -> DataFrame:
        """The current version of each key, without the unwanted ones."""
        spark, folders = self.warehouse.spark, self._folders(self.published())
        if not folders:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(WANTED, T.BooleanType())])).parquet(*folders)
        latest = self._latest(rows) if len(folders) > 1 else rows
        return latest.where(F.col(WANTED)).select(*(col(f.name) for f in schema.fields))


def mirror_stream(stream: DataFrame, warehouse: Warehouse, target: str, key: str, version: str, checkpoint: str,
                  condition: str | None = None, source_decl: TableDecl | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep ``target`` equal to the current versions that pass ``condition``, converted by their comments.

    Current is the row with the greatest ``version`` of its ``key`` among all that have arrived; rows that
    lack either are left out. Neither the order of arrival nor the size of micro-batches or a restart
    changes the outcome. The ledger gets a row for each micro-batch with the running total of arrived rows.
    """
    mirror, ledger = Mirror(warehouse, target, key, version), StreamLedger(warehouse, target, condition)

    def load(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        if number in mirror.published():  # a replay; at most its ledger row is missing
            ledger.add(batch_id, batch.count())
            return
        wanted = condition_column(batch, condition)
        obs = Observation(f"mirror_{target}_{batch_id}")
        rows = (batch.observe(obs, F.count("*").alias("rows"))
                .withColumn(WANTED, F.lit(True) if wanted is None else F.coalesce(wanted, F.lit(False)))
                .where(col(key).isNotNull() & col(version).isNotNull()))
        mirror.add(number, convert_columns(batch.sparkSession, rows, templates_of(batch, source_decl)))
        ledger.add(batch_id, int(obs.get["rows"]))

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).queryName(f"mirror_{target}")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def mirrored_schema(spark: SparkSession, source: DataFrame, source_decl: TableDecl | None) -> T.StructType:
    """The source's columns with the types that their conversions give."""
    return convert_columns(spark, source, templates_of(source, source_decl)).schema
