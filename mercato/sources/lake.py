"""Versioned Parquet tables for append-once landing, compaction and upserts.

Plain Parquet folders cannot replace files in one visible step or merge rows
by key. A table here is a root folder of Parquet *parts* (ordinary Parquet
folders written by Spark) plus ``_manifest/vNNNNNNNNNN.json`` files. Each
manifest lists the parts that make up one version of the table, the last
stream batch applied and free-form metadata. A commit creates the next
manifest file by a rename that never overwrites, through Hadoop's file system
API, so concurrent writers cannot both win and readers always see one
complete version. Readers resolve the newest manifest and read only its parts.

On a cluster that has a transactional table format, its MERGE and OPTIMIZE do
the same; this keeps the jobs on plain Parquet.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from mercato.session import cut_lineage

_MANIFEST_DIR = "_manifest"


@dataclass
class Version:
    number: int
    parts: dict[str, str] = field(default_factory=dict)  # part name -> folder relative to root
    last_batch: int = -1
    meta: dict = field(default_factory=dict)


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # --- manifests -------------------------------------------------------
    def _manifest_path(self, n: int) -> str:
        return f"{self.root}/{_MANIFEST_DIR}/v{n:010d}.json"

    def current(self) -> Version:
        d = self._Path(f"{self.root}/{_MANIFEST_DIR}")
        if not self._fs.exists(d):
            return Version(0)
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        nums = sorted(int(n[1:11]) for n in names if n.startswith("v") and n.endswith(".json"))
        if not nums:
            return Version(0)
        n = nums[-1]
        stream = self._fs.open(self._Path(self._manifest_path(n)))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        doc = json.loads("\n".join(lines))
        return Version(doc["version"], doc["parts"], doc.get("last_batch", -1), doc.get("meta", {}))

    def _commit(self, base: Version, parts: dict[str, str], last_batch: int, meta: dict) -> Version:
        new = Version(base.number + 1, parts, last_batch, meta)
        body = json.dumps({"version": new.number, "parts": parts, "last_batch": last_batch, "meta": meta})
        path = self._Path(self._manifest_path(new.number))
        draft = self._Path(f"{self.root}/{_MANIFEST_DIR}/.{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        never_overwrite = context._gateway.new_array(hadoop.Options.Rename, 0)
        try:  # readers see the whole manifest or none
            hadoop.FileContext.getFileContext(path.toUri(), context._jsc.hadoopConfiguration()).rename(draft, path, never_overwrite)
        except Exception as exc:  # the JVM raises FileAlreadyExistsException
            self._fs.delete(draft, False)
            raise CommitConflict(f"version {new.number} of {self.root} already committed") from exc
        return new

    # --- reads -----------------------------------------------------------
    def read(self, version: Version | None = None) -> DataFrame:
        v = version or self.current()
        paths = [f"{self.root}/{p}" for p in v.parts.values()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def files(self, version: Version | None = None) -> list[tuple[str, int]]:
        """(path, bytes) of every data file of a version."""
        v = version or self.current()
        out = []
        for p in v.parts.values():
            it = self._fs.listFiles(self._Path(f"{self.root}/{p}"), True)
            while it.hasNext():
                s = it.next()
                name = s.getPath().getName()
                if not name.startswith(("_", ".")):
                    out.append((s.getPath().toString(), int(s.getLen())))
        return out

    def read_part(self, name: str, version: Version | None = None) -> DataFrame:
        """One named part (for tables that group several datasets under one manifest)."""
        v = version or self.current()
        return self.spark.read.parquet(f"{self.root}/{v.parts[name]}")

    # --- writes ----------------------------------------------------------
    def new_part(self, name: str) -> str:
        """A relative path for a part folder that does not exist yet."""
        return f"data/{uuid.uuid4().hex}-{name}"

    def stage(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` as a new, not yet visible part folder; returns its relative path."""
        rel = self.new_part(name)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{self.root}/{rel}")
        return rel

    def publish(self, parts: dict[str, str], meta: dict | None = None) -> Version:
        """Make staged parts visible in one commit, replacing parts of the same names."""
        base = self.current()
        new_parts = dict(base.parts)
        new_parts.update(parts)
        return self._commit(base, new_parts, base.last_batch, dict(meta or base.meta))

    def discard(self, rels: list[str]) -> None:
        """Delete staged part folders this job wrote and did not publish."""
        for rel in rels:
            self._fs.delete(self._Path(f"{self.root}/{rel}"), True)

    def _write_part(self, df: DataFrame, files: int | None = None) -> str:
        rel = f"data/{uuid.uuid4().hex}"
        if files is not None:
            df = df.repartition(files)
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(f"{self.root}/{rel}")
        return rel

    def append_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Add one stream batch as a new part, once: a replayed batch id is skipped."""
        base = self.current()
        if batch_id <= base.last_batch:
            return False
        rel = self._write_part(df)
        parts = dict(base.parts)
        parts[f"batch-{batch_id}"] = rel
        self._commit(base, parts, batch_id, base.meta)
        return True

    def compact(self, target_file_mb: float = 128.0) -> Version:
        """Rewrite every part into files of about ``target_file_mb``, in one commit.

        Rows are unchanged (repeats included). Readers keep seeing the old
        version until the new manifest exists. The last applied batch id is
        carried over, so a restarted stream neither reloads nor loses batches.
        """
        base = self.current()
        total = sum(size for _, size in self.files(base))
        n = max(1, int(total // int(target_file_mb * 1024 * 1024)))
        rel = self._write_part(self.read(base), files=n)
        meta = dict(base.meta)
        meta["compacted_from_version"] = base.number
        return self._commit(base, {"compacted": rel}, base.last_batch, meta)

    def merge_latest(self, updates: DataFrame, key: str, order_cols: list[str], buckets: int,
                     batch_id: int | None = None) -> bool:
        """Upsert ``updates`` by ``key``: per key, the row greatest on ``order_cols`` wins.

        Rows live in ``buckets`` hash buckets of the key; only buckets touched
        by the updates are rewritten, the others are carried over by
        reference. The number of buckets is fixed by the first merge and kept
        with the table. With ``batch_id`` a replayed batch is skipped.
        """
        from mercato.operators.dedup import latest_per_key

        base = self.current()
        if batch_id is not None and batch_id <= base.last_batch:
            return False
        buckets = base.meta.get("buckets", buckets)
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
        upd = cut_lineage(updates.withColumn("bucket__", bucket))
        touched = sorted(r[0] for r in upd.select("bucket__").distinct().collect())
        parts = dict(base.parts)
        if touched:
            old_paths = [f"{self.root}/{base.parts[f'bucket-{b}']}" for b in touched if f"bucket-{b}" in base.parts]
            cols = [f.name for f in self.schema.fields]
            merged = upd.select(*cols, "bucket__")
            if old_paths:
                old = self.spark.read.schema(self.schema).parquet(*old_paths).withColumn("bucket__", bucket)
                merged = old.unionByName(merged)
            latest = latest_per_key(merged, [key], order_cols)
            rel_root = f"data/{uuid.uuid4().hex}"
            (latest.repartition(len(touched), "bucket__")
                .write.mode("errorifexists").partitionBy("bucket__").parquet(f"{self.root}/{rel_root}"))
            for b in touched:
                parts[f"bucket-{b}"] = f"{rel_root}/bucket__={b}"
        last = batch_id if batch_id is not None else base.last_batch
        self._commit(base, parts, last, {**base.meta, "buckets": buckets})
        return True
