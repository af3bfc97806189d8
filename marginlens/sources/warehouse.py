"""Named Parquet tables in a directory, with atomic multi-table commits.

Plain Parquet directories support neither atomic overwrites nor upserts, and the jobs need both. So every write
goes to a new directory, and a small JSON catalog lists the directories that make up each table. Publishing the next
catalog version is the commit: a job that stops earlier leaves nothing visible to readers. No files are ever deleted;
:meth:`Warehouse.unused_folders` lists what a retention policy may remove. Only one job may write at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from marginlens.operators.joins import look_up
from marginlens.operators.staging import new_run_dir
from marginlens.sources.buckets import read_buckets, write_bucketed
from marginlens.sources.filesystem import Folder

# Config key for the directory where named queries persist their tables between runs.
HOME_CONFIG_KEY = "spark.marginlens.home"

# Readers open every directory of a table, so the newest ones are compacted once there are this many of them.
FOLDED_AT_ONCE = 8
# An appended directory of this size reads as efficiently as a larger one, so compaction skips it.
COMPACTED_SIZE_BYTES = 2**30
CHANGE_METADATA_FIELDS = (
    StructField("_change", IntegerType()),
    StructField("_deleted", BooleanType()),
    StructField("_new", BooleanType()),
)


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table's Parquet files.

    ``rebalance`` adds a shuffle to write fewer files per partition; a partition too large for one task is split.
    ``bucket_by`` hashes an unpartitioned table into the given number of ``buckets``, for :meth:`Warehouse.read_bucketed`.
    """

    partition_by: Sequence[str] = ()
    rebalance: bool = False
    sort_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int = 1


DEFAULT_LAYOUT = TableLayout()


class Warehouse:
    """The tables stored under ``root``. Write inside :meth:`transaction`; read at any time.

    Streams that write through one instance from different threads must hold the ``turn`` lock around their transactions.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.turn = threading.Lock()
        self._folder = Folder(spark, self.root)
        self._pending: dict | None = None
        self._version = 0
        self._folder_rows: dict[str, dict[str, int]] = {}

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> Warehouse:
        """Return the job's warehouse under :data:`HOME_CONFIG_KEY`, or a new one on shared storage if that is unset."""
        home_dir = spark.conf.get(HOME_CONFIG_KEY, None)
        return cls(
            spark,
            f"{home_dir.rstrip('/')}/{job}" if home_dir else new_run_dir(spark, job),
        )

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically. The block reads its own writes; nested transactions join it."""
        if self._pending is not None:
            yield
            return
        self._pending = self._catalog()
        try:
            self._pending["version"] += 1
            yield
            self._folder.publish_text(
                _get_catalog_path(self._pending["version"]), json.dumps(self._pending)
            )
        finally:
            self._pending = None

    def claim_batch(self, stream: str, batch_id: int) -> bool:
        """Record a micro-batch in the open transaction. Return False if it was already committed."""
        batch_ids = self._open_catalog()["batches"]
        last_batch_id = batch_ids.get(stream, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{stream} is at batch {batch_id}, but the tables hold {last_batch_id}: its checkpoint was lost."
            )
        batch_ids[stream] = batch_id
        return batch_id > last_batch_id

    def last_batch(self, stream: str) -> int | None:
        """Return the ID of the stream's latest recorded micro-batch, if any."""
        return self._catalog()["batches"].get(stream)

    def __contains__(self, name: str) -> bool:
        return name in self._catalog()["tables"]

    def names(self) -> list[str]:
        return sorted(self._catalog()["tables"])

    def folders(self, name: str) -> list[str]:
        """Return the directories that contain the table's current data files."""
        table = self._table(name)
        return self._paths(table["base"] + table["changes"])

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced versions and aborted jobs. Call only while no job is writing."""
        referenced = {
            folder
            for table in self._catalog()["tables"].values()
            for folder in table["base"] + table["changes"]
        }
        return self._paths(
            [
                folder
                for folder in self._folder.names("[!_]*/v*")
                if folder not in referenced
            ]
        )

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the returned DataFrame."""
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        base_df = self._scan(table["base"], schema)
        if not table["changes"]:
            return base_df
        changes_df = self._scan(
            table["changes"], StructType([*schema, *CHANGE_METADATA_FIELDS])
        )
        latest_df = (
            _get_latest_changes(changes_df, table["key"])
            if len(table["changes"]) > 1
            else changes_df
        )
        unchanged_df = look_up(
            base_df,
            changes_df.filter("NOT _new").select(*table["key"]),
            table["key"],
            "left_anti",
        )
        return unchanged_df.unionByName(
            latest_df.filter("NOT _deleted").select(*schema.names)
        )

    def read_bucketed(self, name: str) -> DataFrame:
        """Like :meth:`read`, but avoids shuffles on the bucket key if the table is a single bucketed directory."""
        table = self._table(name)
        layout = TableLayout(**table["layout"])
        if not layout.bucket_by or len(table["base"] + table["changes"]) != 1:
            return self.read(name)
        schema = StructType.fromJson(table["schema"])
        path = f"{self._folder}/{table['base'][0]}"
        return read_buckets(self.spark, schema, path, layout.bucket_by, layout.buckets)

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name, for use in ``spark.sql``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)

    def create(
        self, name: str, schema: StructType, layout: TableLayout = DEFAULT_LAYOUT
    ) -> None:
        """Create an empty table if it does not exist."""
        self._open_catalog()["tables"].setdefault(
            name, _init_table_metadata(schema, layout)
        )

    def replace(
        self, name: str, rows: DataFrame, layout: TableLayout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Overwrite the table with ``rows``, and return them as read back from storage."""
        tables = self._open_catalog()["tables"]
        tables[name] = {
            **_init_table_metadata(rows.schema, layout),
            "base": [self._write(name, rows, layout)],
        }
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to an unpartitioned table, and return them as read back from storage."""
        self.create(name, rows.schema)
        table = self._table(name)
        layout = TableLayout(**table["layout"])
        if table["changes"] or layout.partition_by:
            raise ValueError(
                f"{name} is partitioned or merged by key and cannot be appended to"
            )
        folder = self._write(name, rows, layout)
        table["base"].append(folder)
        self._fold(name)
        return self._scan([folder], rows.schema)

    def merge(
        self,
        name: str,
        key: Sequence[str],
        rows: DataFrame,
        deleted: Column | bool = False,
        new: Column | bool = False,
    ) -> None:
        """Upsert ``rows``, which must be unique by key; where ``deleted`` is true, delete the key instead.

        Only these rows are written, regardless of table size (merge-on-read). Flagging keys that are known to be
        ``new`` lets readers exclude them from the anti join against the base rows.
        """
        self.create(name, rows.schema)
        table = self._table(name)
        columns = [
            col(column.name).cast(column.dataType)
            for column in StructType.fromJson(table["schema"])
        ]
        if not table["base"]:
            self.replace(
                name,
                rows.filter(~lit(deleted)).select(*columns),
                TableLayout(**table["layout"]),
            )
            return
        table["merges"] += 1
        change_metadata = zip(CHANGE_METADATA_FIELDS, (table["merges"], deleted, new))
        changes_df = rows.select(
            *columns,
            *[
                lit(value).alias(meta_field.name)
                for meta_field, value in change_metadata
            ],
        )
        table["key"] = list(key)
        table["changes"].append(self._write(name, changes_df, DEFAULT_LAYOUT))
        self._fold(name)

    def compact(self, name: str) -> None:
        """Rewrite a table into a single directory."""
        self.replace(name, self.read(name), TableLayout(**self._table(name)["layout"]))

    def _fold(self, name: str) -> None:
        """Compact the longest run of newest directories in which none is larger than all the others combined.

        A row's directory at least doubles in size with each rewrite, so small commits never rewrite a large history.
        Size is measured by the row counts in the Parquet footers, since a small directory's bytes are mostly overhead.
        """
        table = self._table(name)
        base_folders = table["base"]
        change_folders = table["changes"]
        schema = StructType.fromJson(table["schema"])
        newest_first = reversed(base_folders + change_folders)
        candidates = list(
            takewhile(
                lambda folder: change_folders
                or self._folder.size_of(folder) < COMPACTED_SIZE_BYTES,
                newest_first,
            )
        )
        if len(candidates) < FOLDED_AT_ONCE:
            return
        cached_counts = self._folder_rows.get(name, {})
        reader = self.spark.read.schema(schema)
        row_counts = [
            (
                cached_counts[folder]
                if folder in cached_counts
                else reader.parquet(f"{self.root}/{folder}").count()
            )
            for folder in candidates
        ]
        self._folder_rows[name] = dict(zip(candidates, row_counts))
        eligible_lengths = [
            n
            for n in range(FOLDED_AT_ONCE, len(row_counts) + 1)
            if 2 * max(row_counts[:n]) <= sum(row_counts[:n])
        ]
        if not eligible_lengths:
            return
        start = len(base_folders + change_folders) - max(eligible_lengths)
        if not change_folders:
            base_folders[start:] = [
                self._write(
                    name,
                    self._scan(base_folders[start:], schema),
                    TableLayout(**table["layout"]),
                )
            ]
        elif start < len(base_folders):
            self.compact(name)
        else:
            changes_df = self._scan(
                change_folders[start - len(base_folders) :],
                StructType([*schema, *CHANGE_METADATA_FIELDS]),
            )
            change_folders[start - len(base_folders) :] = [
                self._write(
                    name, _get_latest_changes(changes_df, table["key"]), DEFAULT_LAYOUT
                )
            ]

    def _catalog(self) -> dict:
        if self._pending is not None:
            return self._pending
        # Skip the directory listing if the latest catalog version is the last one seen or its successor.
        version_exists = [
            self._folder.holds(_get_catalog_path(self._version + offset))
            for offset in range(3)
        ]
        is_latest_known = version_exists[0] and not version_exists[2]
        latest_path = (
            _get_catalog_path(self._version + version_exists[1])
            if is_latest_known
            else self._folder.last_name("_catalog/*.json")
        )
        catalog = (
            json.loads(self._folder.read_text(latest_path))
            if latest_path
            else {"version": 0, "tables": {}, "batches": {}}
        )
        self._version = catalog["version"]
        return catalog

    def _open_catalog(self) -> dict:
        if self._pending is None:
            raise RuntimeError("Write to a warehouse inside its transaction().")
        return self._pending

    def _table(self, name: str) -> dict:
        tables = self._catalog()["tables"]
        if name not in tables:
            raise KeyError(
                f"{self.root} holds no table {name}; it has {sorted(tables)}"
            )
        return tables[name]

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _write(self, name: str, rows: DataFrame, layout: TableLayout) -> str:
        folder = f"{name}/v{self._open_catalog()['version']}-{uuid.uuid4().hex[:12]}"
        if layout.rebalance:
            rows = rows.hint(
                "rebalance", *[col(column) for column in layout.partition_by]
            )
        if layout.sort_by:
            rows = rows.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        writer = rows.write.option("compression", "zstd").options(
            **layout.write_options
        )
        if layout.bucket_by:
            write_bucketed(
                self.spark,
                writer,
                f"{self._folder}/{folder}",
                layout.bucket_by,
                layout.buckets,
            )
        else:
            writer.partitionBy(*layout.partition_by).parquet(f"{self.root}/{folder}")
        return folder

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(*self._paths(folders))
            .select(*schema.names)
        )


def _get_catalog_path(version: int) -> str:
    return f"_catalog/{version:012d}.json"


def _get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. It stays flagged as new only if every change to that key was."""
    latest_df = changes.groupBy(*key).agg(
        max_by(struct("*"), "_change").withField("_new", F.min("_new")).alias("last")
    )
    return latest_df.select("last.*")


def _init_table_metadata(schema: StructType, layout: TableLayout) -> dict:
    definition = {"schema": schema.toNullable().jsonValue(), "layout": asdict(layout)}
    return {**definition, "key": [], "base": [], "changes": [], "merges": 0}
