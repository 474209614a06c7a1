"""Batch upserts and deletes by key on a stored table, using merge-on-read.

Changes are spread across the whole map, so rewriting the affected files would mean rewriting the
table for every batch. Instead, each batch appends its rows and a list of its keys, which readers
use to filter out older rows with the same keys. The table is rewritten only when the list of
changed keys grows too large for Spark to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from mapstead.operators.ranking import top_per_group
from mapstead.operators.skew import Lookup
from mapstead.settings import BROADCAST_BYTES, ROWS_PER_FILE
from mapstead.sources.tables import (
    FILE_SHARD_SQL,
    SINCE,
    StoredTable,
    quote_identifier,
    write_sharded,
)
from mapstead.sources.versions import Batch
from mapstead.workspace import run_concurrently, materialize_with_metrics

# Number of batch folders to compact into one.
SETTLE_BATCHES = 16

# Approximate ratio of the keys' broadcast size to their Parquet size.
KEY_EXPANSION = 8

# Maximum number of hash bits used to shard keys.
SHARD_BITS = 12


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``.

    If ``order`` columns are given, the record with the greatest values is kept, with nulls sorting
    lowest. They need not be columns of the table. A narrow ledger tracks their values, including
    for deleted keys, so a stale record is never reinserted.
    """

    table: StoredTable
    key: Sequence[str]
    order: Sequence[StructField] = ()

    def track(self, records: DataFrame) -> None:
        """Initialize the ledger from the table's source records, unless it already exists."""
        version = self.table.versions.current()
        if not (version.ledger or version.changes):
            ledger_folder = self._write_keys(
                records.withColumn(SINCE, F.lit(0)), records.count()
            )
            self.table.commit(replace(version, key=self.key, ledger=[ledger_folder]))

    def ledger(self) -> DataFrame:
        """Return the key and order columns of every record that has ever been current."""
        version = self.table.versions.current()
        return self.table.open([*version.ledger, *version.changes], self._key_schema)

    def upsert(
        self, batch: Batch, rows: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert a batch atomically. Replaying an applied batch is a no-op.

        A key is deleted if ``removed`` is true for its latest row. Reads only the ledger shards
        that contain the batch's keys, and none of the table's rows.
        """
        if self.table.has_applied(batch):
            return
        newest_first = [F.desc_nulls_last(field.name) for field in self.order]
        latest_df = top_per_group(rows, self.key, newest_first, 1).alias("offered")
        if self.table.versions.current().key:
            latest_df = latest_df.join(
                self._rivals(rows).alias("held"), self._holds_out(), "left_anti"
            )
        self.revise(batch, latest_df, removed)

    def revise(
        self, batch: Batch, rows: DataFrame, removed: Column | None = None
    ) -> None:
        """Apply a new batch whose rows are already unique by key and known to be the latest."""
        rows, metrics = materialize_with_metrics(rows, rows=F.count("*"))
        version = self.table.versions.current()
        row_count = metrics["rows"]
        upserts_df = rows if removed is None else rows.where(~removed)
        since_version = F.lit(self.table.versions.next_number())
        writes = (
            partial(
                self.table.write, upserts_df.select(*self.table.schema.names), row_count
            ),
            partial(self._write_keys, rows.withColumn(SINCE, since_version), row_count),
        )
        data_folder, keys_folder = run_concurrently(self.table.spark, call, writes)
        changes = [*version.changes, keys_folder]
        self.table.commit(
            replace(version.adding(batch, [data_folder]), key=self.key, changes=changes)
        )
        self._maintain(changes)

    @property
    def _key_schema(self) -> StructType:
        key_fields = [self.table.schema[name] for name in self.key]
        return StructType([*key_fields, *self.order]).add(SINCE, "integer")

    def _hash(self, bits: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(1 << bits))

    def _write_keys(self, records: DataFrame, row_count: int) -> str:
        """Write keys to a new folder, sharded by hash, and return the folder name.

        A shard ID is the hash bits prefixed with a 1 bit, whose position encodes the bit count.
        """
        folder = self.table.versions.new_folder()
        bits = min(
            (row_count // ROWS_PER_FILE(records.sparkSession)).bit_length(), SHARD_BITS
        )
        write_sharded(
            records.select(*self._key_schema.names),
            self._hash(bits) + (1 << bits),
            folder,
        )
        return folder.name

    def _rivals(self, rows: DataFrame) -> DataFrame:
        batch_keys = Lookup(
            rows.select(*self.key).distinct(),
            hashes=F.collect_set(self._hash(SHARD_BITS)),
        )
        shard_counts = [1 << bits for bits in range(SHARD_BITS + 1)]
        shard_ids = {
            n + key_hash % n
            for key_hash in batch_keys.metrics["hashes"]
            for n in shard_counts
        }
        # A SQL string sends thousands of shard IDs to the JVM in one call instead of one per ID.
        shard_filter = (
            f"{FILE_SHARD_SQL} IN ({', '.join(map(str, shard_ids)) or 'NULL'})"
        )
        return batch_keys.join(self.ledger().where(shard_filter), self.key, "left_semi")

    def _holds_out(self) -> Column:
        """Build the join condition: ``held`` has the same key as ``offered`` and is no older."""
        existing_order, incoming_order = (
            ", ".join(quote_identifier(side, field.name) for field in self.order)
            for side in ("held", "offered")
        )
        same_key = (
            f"{quote_identifier('held', name)} = {quote_identifier('offered', name)}"
            for name in self.key
        )
        return F.expr(
            " AND ".join(
                (*same_key, f"struct({existing_order}) >= struct({incoming_order})")
            )
        )

    def _maintain(self, changes: Sequence[str]) -> None:
        """Compact as needed so reads have few changed keys to look up and few folders to list."""
        table = self.table
        changed_bytes = sum((table.versions.root / name).size() for name in changes)
        if KEY_EXPANSION * changed_bytes > BROADCAST_BYTES(table.spark):
            table.rewrite()
        elif not table.settle(SETTLE_BATCHES):
            return

        def compact_keys(folders: Sequence[str]) -> Sequence[str]:
            keys_df = table.open(folders, self._key_schema)
            return (
                [self._write_keys(keys_df, keys_df.count())]
                if len(folders) > 1
                else folders
            )

        version = table.versions.current()
        ledger_folders = compact_keys(version.ledger) if self.order else []
        table.commit(
            replace(
                version, changes=compact_keys(version.changes), ledger=ledger_folders
            )
        )
