"""Targets and the job ledger, stored as Parquet under one shared folder.

Every committed batch of a target lands in its own ``_load=<stage>-<job>-<batch>``
partition. Appends use dynamic partition overwrite, so replaying a batch after
a crash replaces what the interrupted attempt left instead of adding to it. A
replace writes its rows to a version folder and then publishes that version
by creating one small file, so a failed replace leaves the earlier rows. The jobs
of one stage share a version, named after the stage: workers that replace a target
at the same moment need no word with each other to write side by side.

The ledger is append-only: history adopted from elsewhere is Parquet under
``ledger/history``; every later state change is one small JSON-lines file
under ``ledger/changes``, written through the Hadoop file system API so a
change costs no Spark job and is never rewritten in place.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.identifiers import col
from ferry.loads.catalog import LOAD, CatalogTarget
from ferry.operators.ledger import FULL_LEDGER_SCHEMA, latest_jobs
from ferry.sources.fs import list_names, path_exists, publish_text, read_text, write_text
from ferry.spec import TableDecl

IMPORT = "import"  # the load of the rows that a target held before


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._stored: DataFrame | None = None
        self._appended: list[tuple] = []
        self._adoptable: dict[str, tuple[DataFrame, TableDecl | None]] = {}
        self._tables: dict[str, CatalogTarget] = {}

    def attach_table(self, name: str, table: str, key: str) -> None:
        """Let loads of the target ``name`` append to an existing table of the session's catalog in place.

        ``key`` is the table's unique integer column.
        """
        self._tables[name.lower()] = CatalogTarget(self.spark, table, key, f"{self.root}/attempts/{name}")

    def adopt_when_used(self, name: str, rows: DataFrame, decl: TableDecl | None = None) -> None:
        """Adopt an existing target's rows the first time a load touches it."""
        self._adoptable[name] = (rows, decl)

    def _adopt(self, name: str) -> None:
        pending = self._adoptable.pop(name, None)
        if pending is not None and not path_exists(self.spark, self.target_path(name)):
            self.import_table(name, *pending)

    def beside(self, spark: SparkSession) -> Warehouse:
        """The same warehouse for another worker, with a session of its own.

        Targets to adopt are adopted now, as two workers can't both do it later.
        """
        for name in list(self._adoptable):
            self._adopt(name)
        other = Warehouse(spark, self.root)
        for name, target in self._tables.items():
            other.attach_table(name, target.table, target.key)
        return other

    # ---- targets -------------------------------------------------------
    def target_path(self, name: str) -> str:
        """Folder of the target's published version."""
        return f"{self.root}/targets/{name}/{[*self.versions(name), 'first'][0]}"

    def versions(self, name: str) -> list[str]:
        """Published versions of a target, the latest first."""
        found = [s.split("~")[1:] for s in reversed(list_names(self.spark, f"{self.root}/versions/{name}"))]
        if any(shared for _, *shared in found):  # versions that several targets have in common count once all are there
            complete = set(list_names(self.spark, f"{self.root}/published"))
            found = [f for f in found if len(f) == 1 or f[0] in complete]
        return list(dict.fromkeys(version for version, *_ in found))

    def _publish(self, name: str, version: str) -> None:
        # Two workers may both find a version unpublished; the second file then changes nothing.
        if version not in self.versions(name):
            stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
            write_text(self.spark, f"{self.root}/versions/{name}/{stamp}-{uuid.uuid4().hex[:8]}~{version}", "")

    def publish_together(self, names: list[str], version: str) -> None:
        """Publish one version of several targets at the same moment, by creating one file."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        for name in names:
            write_text(self.spark, f"{self.root}/versions/{name}/{stamp}-{uuid.uuid4().hex[:8]}~{version}~together", "")
        write_text(self.spark, f"{self.root}/published/{version}", "")

    def has_target(self, name: str) -> bool:
        if name.lower() in self._tables:
            return True
        self._adopt(name)
        return path_exists(self.spark, self.target_path(name))

    def target_names(self) -> list[str]:
        return sorted(set(self._adoptable) | set(list_names(self.spark, f"{self.root}/targets")))

    def read_target(self, name: str, decl: TableDecl | T.StructType, with_load: bool = False,
                    version: str | None = None, without: list[str] | None = None) -> DataFrame:
        """Target rows with the declared schema; an absent target is empty.

        ``with_load`` keeps the ``_load`` column naming the batch each row came in. ``version`` is read
        instead of the published one. What attempts at the loads ``without`` left is left out.
        """
        schema = decl.schema if isinstance(decl, TableDecl) else decl
        if name.lower() in self._tables:
            rows = self._tables[name.lower()].read(schema, without or [])
            return rows.withColumn(LOAD, F.lit(None).cast("string")) if with_load else rows
        full = T.StructType(list(schema.fields) + [T.StructField(LOAD, T.StringType())])
        path = f"{self.root}/targets/{name}/{version}"
        if version is None and self.has_target(name):
            path = self.target_path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], full if with_load else schema)
        rows = self.spark.read.schema(full).parquet(path)
        if without:
            rows = rows.where(~F.col(LOAD).isin(without))
        return rows if with_load else rows.drop(LOAD)

    def read_stage(self, name: str, decl: TableDecl | T.StructType, stage_id: int) -> DataFrame:
        """The rows that a stage put into a target it replaced, also after later replaces."""
        folder = f"{self.root}/targets/{name}"
        for version in self.versions(name):
            loads = list_names(self.spark, f"{folder}/{version}")
            if any(load.startswith(f"{LOAD}={stage_id}-") for load in loads):
                schema = decl.schema if isinstance(decl, TableDecl) else decl
                rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())]))
                return rows.parquet(f"{folder}/{version}").where(
                    col(LOAD).startswith(f"{stage_id}-")).drop(LOAD)
        raise LookupError(f"stage {stage_id} put no rows into {name}")

    def load_ids(self, name: str) -> list[str]:
        """Ids of the loads that the target holds, by the names of their folders."""
        if name in self._adoptable:
            return [IMPORT]
        return [f.split("=", 1)[1] for f in list_names(self.spark, self.target_path(name)) if f.startswith(LOAD)]

    def write_load(self, name: str, rows: DataFrame, load_id: str, replace: bool) -> None:
        """Commit one batch; ``replace`` leaves it as the target's only load."""
        self.write_loads(name, rows.withColumn(LOAD, F.lit(load_id)), replace)

    def write_loads(self, name: str, rows: DataFrame, replace: bool, version: str | None = None,
                    publish: bool = True) -> None:
        """Commit rows that carry their own ``_load`` value (several loads in one job).

        A replace writes a version of the target, by default a new one, and publishes it once the
        rows are complete; until then, and after a failure, readers find the earlier rows. Loads that
        replace by the same ``version`` end up side by side. Without ``publish`` the version stays
        unseen until ``publish_together`` names it.
        """
        if name.lower() in self._tables:
            if replace:
                raise ValueError(f"{name} is a catalog table, which loads only append to")
            self._tables[name.lower()].append(rows)
            return
        if replace:
            if publish:
                self._adoptable.pop(name, None)
            else:
                self._adopt(name)
            version = version or uuid.uuid4().hex
            path = f"{self.root}/targets/{name}/{version}"
        else:
            self._adopt(name)
            path = self.target_path(name)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD).parquet(path))
        if replace and publish:
            self._publish(name, version)

    def empty_target(self, name: str, decl: TableDecl, version: str) -> None:
        """Replace a target by no rows (a replace whose source selects nothing)."""
        rows = self.spark.createDataFrame([], decl.schema).withColumn(LOAD, F.lit("empty"))
        self.write_loads(name, rows, replace=True, version=version)

    def loads(self, name: str) -> DataFrame:
        """Committed load ids of a target with their row counts."""
        if not self.has_target(name):
            return self.spark.createDataFrame([], "load STRING, rows BIGINT")
        return (self.spark.read.schema(f"{LOAD} STRING").parquet(self.target_path(name)).groupBy(col(LOAD).alias("load"))
                .agg(F.count(F.lit(1)).alias("rows")))

    def load_files(self) -> DataFrame:
        """The data files that jobs wrote under all versions of the targets, one row for each.

        Columns: target, job_id, seq (of the ledger row that records the file's batch, or would be the
        job's next), row_count, size_bytes and written_at.
        """
        files = self.spark.createDataFrame([], "target STRING, load STRING, row_count BIGINT, size_bytes BIGINT, written_at TIMESTAMP")
        for name in list_names(self.spark, f"{self.root}/targets"):
            for version in list_names(self.spark, f"{self.root}/targets/{name}"):
                stored = self.spark.read.schema(f"{LOAD} STRING").parquet(f"{self.root}/targets/{name}/{version}")
                files = files.unionByName(stored.groupBy(
                    F.lit(name).alias("target"), F.col(LOAD).alias("load"), "_metadata.file_path",
                    F.col("_metadata.file_size").alias("size_bytes"),
                    F.col("_metadata.file_modification_time").alias("written_at"),
                ).agg(F.count("*").alias("row_count")).drop("file_path"))
        parts = F.split("load", "-")
        files = files.where(F.col("load").rlike(r"^\d+-\d+-\d+$")).select(
            "target", parts[1].cast("bigint").alias("job_id"), parts[2].cast("int").alias("batch"),
            "row_count", "size_bytes", "written_at")
        ledger = self.ledger().select("job_id", "batch", "seq")
        recorded = ledger.where("batch > 0").groupBy("job_id", "batch").agg(F.min("seq").alias("own"))
        following = ledger.groupBy("job_id").agg((F.max("seq") + 1).alias("following"))
        return (files.join(recorded, ["job_id", "batch"], "left").join(following, "job_id", "left")
                .select("target", "job_id", F.coalesce("own", "following").alias("seq"), "row_count", "size_bytes", "written_at"))

    def import_table(self, name: str, rows: DataFrame, decl: TableDecl | None = None) -> None:
        """Adopt the current contents of an existing target as its first load."""
        if decl is not None:
            rows = rows.select(*[col(c.name).cast(c.spark_type).alias(c.name) for c in decl.columns])
        self.write_load(name, rows, IMPORT, replace=True)

    # ---- ledger --------------------------------------------------------
    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def ledger(self) -> DataFrame:
        """Every ledger row: those stored when first read, plus this writer's own.

        Rows this object appended are served from memory instead of listing their files
        again. ``reload_ledger`` shows what other workers appended since.
        """
        if self._stored is None:
            parts, changes = [], self._change_names()
            snapshot = max(list_names(self.spark, f"{self.ledger_path}/snapshots"), default=None)
            link = f"{self.ledger_path}/history-link.json"
            if snapshot:
                kept = json.loads(read_text(self.spark, f"{self.ledger_path}/snapshots/{snapshot}"))
                parts.append(self.spark.read.schema(FULL_LEDGER_SCHEMA).parquet(f"{self.ledger_path}/{kept['folder']}"))
                changes = sorted(set(changes) - set(kept["covers"]))
            elif path_exists(self.spark, link):
                linked = json.loads(read_text(self.spark, link))["path"]
                parts.append(self.spark.read.schema(FULL_LEDGER_SCHEMA).parquet(linked))
            if not snapshot and path_exists(self.spark, f"{self.ledger_path}/history"):
                parts.append(self.spark.read.schema(FULL_LEDGER_SCHEMA).parquet(f"{self.ledger_path}/history"))
            if changes:
                files = [f"{self.ledger_path}/changes/{name}" for name in changes] if snapshot else [f"{self.ledger_path}/changes"]
                parts.append(self.spark.read.schema(FULL_LEDGER_SCHEMA)
                             .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(files))
            stored = self.spark.createDataFrame([], FULL_LEDGER_SCHEMA)
            for p in parts:
                stored = stored.unionByName(p)
            self._stored = stored
        if not self._appended:
            return self._stored
        return self._stored.unionByName(self.spark.createDataFrame(self._appended, FULL_LEDGER_SCHEMA))

    def _change_names(self) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.ledger_path}/changes") if not n.startswith(".")]

    def compact_ledger(self) -> None:
        """Reduce the ledger to the latest row of each job of a completed stage, while others may go on.

        Stages with an unfinished job keep their whole history, which a resume checks.
        The rows are written to a snapshot first. The small file that then publishes it names the
        changes that the snapshot holds, so a change that was appended meanwhile is read beside it. The
        files that the snapshot replaces are no longer read and may be archived.
        """
        covers = self._change_names()
        self.reload_ledger()
        folder = f"compacted/{uuid.uuid4().hex}"
        # Changes that arrive from here on may be in the snapshot too; a repeated ledger row counts once.
        rows, latest = self.ledger(), latest_jobs(self.ledger())
        unfinished = latest.where("state <> 'completed'").select("stage_id").distinct()
        kept = latest.join(unfinished, "stage_id", "left_anti").unionByName(rows.join(unfinished, "stage_id", "left_semi"))
        kept.select(*FULL_LEDGER_SCHEMA.fieldNames()).write.parquet(f"{self.ledger_path}/{folder}")
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        publish_text(self.spark, f"{self.ledger_path}/snapshots/{stamp}-{uuid.uuid4().hex[:8]}.json",
                     json.dumps({"folder": folder, "covers": covers}))
        self.reload_ledger()

    def reload_ledger(self) -> None:
        """Read the stored ledger again when it is next needed, other writers' rows included."""
        self._stored, self._appended = None, []

    def append_ledger(self, rows: list[dict]) -> None:
        """Durably append ledger rows (one small file) before anything relies on them."""
        if not rows:
            return
        names = FULL_LEDGER_SCHEMA.fieldNames()
        data = [tuple(r.get(n) for n in names) for r in rows]

        def enc(v):
            return v.isoformat() if isinstance(v, dt.datetime) else v
        text = "".join(json.dumps({n: enc(v) for n, v in zip(names, d) if v is not None}) + "\n"
                       for d in data)
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        publish_text(self.spark, f"{self.ledger_path}/changes/{stamp}-{uuid.uuid4().hex[:8]}.json", text)
        if self._stored is not None:
            self._appended.extend(data)

    def link_ledger_history(self, path: str) -> None:
        """Continue a Parquet ledger kept at ``path`` without copying it.

        The linked rows are read, never written: new changes land here.
        """
        write_text(self.spark, f"{self.ledger_path}/history-link.json", json.dumps({"path": path}) + "\n")
        self._stored, self._appended = None, []

    def has_ledger(self) -> bool:
        return path_exists(self.spark, self.ledger_path)

    def import_ledger(self, history: DataFrame) -> None:
        """Continue a ledger kept elsewhere: its rows become this ledger's history."""
        have = set(history.columns)
        cols = [col(f.name).cast(f.dataType).alias(f.name) if f.name in have
                else F.lit(None).cast(f.dataType).alias(f.name) for f in FULL_LEDGER_SCHEMA.fields]
        history.select(*cols).write.mode("append").parquet(f"{self.ledger_path}/history")
        self._stored, self._appended = None, []
