"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<table>/part=<id>``. It becomes visible only when a manifest
in ``_commits`` lists it, so a failed run leaves the last committed state intact and can safely be
retried. Nothing is overwritten or deleted. A store supports only one writer at a time.

A table can be replaced, appended to or amended. An amendment is a changelog of inserted and
deleted rows, with a ``change`` of 1 or -1 respectively, and is merged on read.

A table used for lookups by batches declares a bucketing ``key``. The bucket count grows with the
table, and a batch reads and compacts only the buckets that it touches. Set ``even`` if the key
cannot be skewed; changes can then be partitioned by the key alone when they are merged.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from armwise.concurrency import run_concurrently
from armwise.functions.sql import identifier, aliased_columns
from armwise.operators.sizing import fits_one_task, repartition_by_size
from armwise.scratch import can_broadcast
from armwise.sources.files import Location

# If a bucket has more parts than this at one level, they are compacted into one at the next level.
MAX_PARTS = 16
BUCKET_BYTES = 256 * 2**20
# At or above this ratio of keys to stored rows, processing all rows is cheaper than a shuffle join.
_BULK_FRACTION = 1 / 8

Transform = Callable[[DataFrame], DataFrame]


class Matching:
    """A filter that semi-joins rows with the materialized ``keys`` using the ``on`` expressions.

    The join is null-safe, and the keys are broadcast if their count is small enough. If ``on``
    includes a table's bucketing key, only the matching buckets are read. If batches are clustered
    by a column such as the date, pass it as ``clustered_by`` so that Parquet skips files outside
    the keys' range. Without join expressions, all rows in that range are selected.
    """

    def __init__(
        self, keys: DataFrame, *on: str, clustered_by: str | None = None
    ) -> None:
        self._keys = keys
        self._on = on
        self._clustered_by = clustered_by

    def __call__(self, rows: DataFrame) -> DataFrame:
        n_keys, lower_bound, upper_bound = self._profile
        if self._clustered_by:
            rows = rows.where(col(self._clustered_by).between(lower_bound, upper_bound))
        if not self._on:
            return rows
        keys_df = self._keys.selectExpr(
            *(f"{key} AS _key_{n}" for n, key in enumerate(self._on))
        )
        keys_df = broadcast(keys_df) if can_broadcast(n_keys) else keys_df.distinct()
        join_condition = " AND ".join(
            f"{key} <=> _key_{n}" for n, key in enumerate(self._on)
        )
        return rows.join(keys_df, expr(join_condition), "left_semi")

    def buckets(self, table: "Table") -> set[int]:
        """Return the table's buckets that may contain matching rows."""
        if table.n_buckets == 1 or table.key not in self._on:
            return set(range(table.n_buckets))
        return {
            row[0] for row in self._keys.selectExpr(table.bucket).distinct().collect()
        }

    def whole_range(self) -> "Matching":
        """Return a filter that selects all rows in the keys' range, which avoids the join."""
        range_filter = Matching(self._keys, clustered_by=self._clustered_by)
        range_filter._profile = self._profile
        return range_filter

    @property
    def size(self) -> int:
        """The number of keys, including duplicates."""
        return self._profile[0]

    @cached_property
    def _profile(self) -> tuple:
        column = self._clustered_by or "NULL"
        return self._keys.selectExpr(
            "count(*)", f"min({column})", f"max({column})"
        ).first()


@dataclass
class Part:
    """Metadata for one write: its live buckets, their mean size and its compaction level."""

    name: str = field(default_factory=lambda: f"p{uuid.uuid4().hex}")
    buckets: list[int] = field(default_factory=lambda: [0])
    bucket_bytes: float = 0
    level: int = 0
    bucket_rows: float = 0


@dataclass
class Table:
    """A table's metadata entry in the manifest."""

    schema: dict
    amended: bool = False
    key: str | None = None
    n_buckets: int = 1
    parts: list[Part] = field(default_factory=list)
    even: bool = False

    @property
    def bucket(self) -> str:
        """The SQL expression that assigns a row to a bucket."""
        return f"pmod(xxhash64({self.key}), {self.n_buckets})"

    @property
    def n_rows(self) -> int:
        """The estimated row count before merging changes. Tracked only for tables with a key."""
        return round(sum(part.bucket_rows * len(part.buckets) for part in self.parts))

    def net(self, changes: DataFrame, n_rows: int) -> DataFrame:
        """Compute this table's net changes, sizing partitions for about ``n_rows`` input rows."""
        if fits_one_task(n_rows):
            return _net_changes(changes)
        if not self.even:
            return _net_changes(
                repartition_by_size(changes, n_rows, *changes.drop("change").columns)
            )
        keyed_df = changes.selectExpr("*", f"{self.key} AS _key")
        return _net_changes(repartition_by_size(keyed_df, n_rows, "_key")).drop("_key")


class Version:
    """A point-in-time snapshot of a store's tables."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, dict]) -> None:
        self.spark = spark
        self.root = root
        self.tables = {
            name: Table(**entry | {"parts": [Part(**part) for part in entry["parts"]]})
            for name, entry in tables.items()
        }

    def read(
        self, table: str, scope: Matching | None = None, without: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, filtering by ``scope`` first so that other rows are not shuffled.

        The ``without`` columns are also dropped first. Rows must be unique on the remaining ones.
        """
        if table not in self.tables:
            raise KeyError(f"{self.root} has no table {table}")
        entry = self.tables[table]
        rows = self.written(table, scope).drop(*without)
        if not entry.amended:
            return rows
        if len(entry.parts) > 1:
            rows = entry.net(rows, self.rows_to_read(table, scope))
        return rows.drop("change")

    def written(self, table: str, scope: Matching | None = None) -> DataFrame:
        """Read rows as stored. For an amended table, they are unmerged and include ``change``."""
        entry = self.tables[table]
        rows = self._scan(table, entry.parts, scope.buckets(entry) if scope else None)
        return scope(rows) if scope else rows

    def scope(self, table: str, keys: Matching) -> Matching:
        """Return ``keys``, or their whole range for a bulk read. Callers must accept extra rows."""
        return keys.whole_range() if self.is_bulk(table, keys) else keys

    def rows_to_read(self, table: str, scope: Matching | None = None) -> int:
        """Estimate the row count for partition sizing; 0 for a missing table or a small key set."""
        skip_sizing = table not in self.tables or (scope and can_broadcast(scope.size))
        return 0 if skip_sizing else self.tables[table].n_rows

    def is_bulk(self, table: str, keys: Matching) -> bool:
        """Return whether there are so many keys that a full scan is cheaper than a key lookup."""
        is_large_fraction = keys.size >= _BULK_FRACTION * self.rows_to_read(table)
        return is_large_fraction and not can_broadcast(keys.size)

    def attachment(self, name: str) -> str:
        """Return the folder allocated by ``Commit.attach``."""
        (folder,) = self._folders(name, self.tables[name].parts)
        return folder

    def folders(self) -> list[str]:
        """List this version's data folders. Others can be deleted once they have no readers."""
        tables = self.tables.items()
        return [
            folder
            for name, table in tables
            for folder in self._folders(name, table.parts)
        ]

    def _folders(
        self, table: str, parts: Sequence[Part], buckets: set[int] | None = None
    ) -> list[str]:
        is_bucketed = self.tables[table].n_buckets > 1
        return [
            f"{self.root}/{table}/part={part.name}"
            + f"/key_bucket={bucket}" * is_bucketed
            for part in parts
            for bucket in part.buckets
            if buckets is None or bucket in buckets
        ]

    def _scan(
        self, table: str, parts: Sequence[Part], buckets: set[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self.tables[table].schema)
        folders = self._folders(table, parts, buckets)
        base_path = folders[0] if len(folders) == 1 else f"{self.root}/{table}"
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*folders)
        )
        return (
            rows
            if rows.columns == schema.names
            else rows.select(*map(identifier, schema.names))
        )


class Commit(Version):
    """An open transaction that reads its own uncommitted writes."""

    def replace(self, table: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows``, partitioned on ``by``, and read them back."""
        self.tables.pop(table, None)
        return self.append(table, rows, by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def append(self, table: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Append ``rows`` to the table and read them back."""
        self.tables.setdefault(table, Table(rows.schema.jsonValue()))
        return self._write(table, rows, by)

    def accumulate(
        self, table: str, rows: DataFrame, rollup: Transform, key: str | None = None
    ) -> DataFrame:
        """Like ``append``, for a table that batches read. Parts are compacted with ``rollup``."""
        self.tables.setdefault(table, Table(rows.schema.jsonValue(), key=key))
        self._compact(table, rollup)
        written_df = self._write(table, rows)
        self._spread(table, rollup)
        return written_df

    def apply(
        self, table: str, changes: DataFrame, key: str | None = None, even: bool = False
    ) -> DataFrame:
        """Write a changelog, as returned by ``compute_changes``, and read it back."""
        new_entry = Table(changes.schema.jsonValue(), amended=True, key=key, even=even)
        entry = self.tables.setdefault(table, new_entry)
        self._compact(table, _net_changes)
        written_df = self._write(table, changes)
        self._spread(table, partial(entry.net, n_rows=entry.n_rows))
        return written_df

    def amend(
        self,
        table: str,
        scope: Matching,
        update_fn: Callable[[DataFrame | None], DataFrame],
        key: str | None = None,
        even: bool = False,
    ) -> DataFrame:
        """Insert, update and delete rows within ``scope``, and return the changelog.

        ``update_fn`` receives the existing rows in scope, or None for a new table, and returns
        the distinct rows that replace them.
        """
        if table not in self.tables:
            return self.apply(table, compute_changes(None, update_fn(None)), key, even)
        inserts = _with_change_sign(update_fn(self.read(table, scope)), 1)
        # Retract the stored changes without merging them first, so they are aggregated only once.
        retractions = self.written(table, scope).withColumn("change", -col("change"))
        n_stored = self.rows_to_read(table, scope)
        n_rows = n_stored + max(n_stored, scope.size)
        return self.apply(
            table, self.tables[table].net(inserts.unionByName(retractions), n_rows)
        )

    def attach(self, name: str) -> str:
        """Allocate a folder for artifacts committed with the tables, such as a fitted model."""
        self.tables[name] = Table(schema={}, parts=[Part()])
        return self.attachment(name)

    def _write(
        self, table: str, rows: DataFrame, by: str | None = None, level: int = 0
    ) -> DataFrame:
        entry = self.tables[table]
        part = Part(level=level)
        folder = f"{self.root}/{table}/part={part.name}"
        if entry.n_buckets > 1:
            rows = rows.selectExpr("*", f"{entry.bucket} AS key_bucket")
            by = "key_bucket"
        writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
        writer.parquet(folder, compression="zstd" if entry.n_buckets > 1 else None)
        if entry.n_buckets > 1:
            names = Location(self.spark, folder).entries()
            part.buckets = sorted(
                int(name.partition("=")[2]) for name in names if "=" in name
            )
        written_df = self._scan(table, [part])
        if entry.key and part.buckets:
            part.bucket_bytes = Location(self.spark, folder).size() / len(part.buckets)
            part.bucket_rows = written_df.count() / len(part.buckets)
        entry.parts.append(part)
        return written_df

    def _compact(self, table: str, merge_fn: Transform) -> None:
        """Compact buckets with too many parts, level by level to limit write amplification."""
        entry = self.tables[table]
        for level in sorted({part.level for part in entry.parts}):
            level_parts = [part for part in entry.parts if part.level == level]
            counts = Counter(bucket for part in level_parts for bucket in part.buckets)
            if to_compact := {
                bucket for bucket, count in counts.items() if count > MAX_PARTS
            }:
                self._write(
                    table,
                    merge_fn(self._scan(table, level_parts, to_compact)),
                    level=level + 1,
                )
                for part in level_parts:
                    part.buckets = [
                        bucket for bucket in part.buckets if bucket not in to_compact
                    ]
        entry.parts = [part for part in entry.parts if part.buckets]

    def _spread(self, table: str, merge_fn: Transform) -> None:
        """Rebucket with 4x headroom once the mean bucket size exceeds ``BUCKET_BYTES``."""
        entry = self.tables[table]
        required_buckets = (
            sum(part.bucket_bytes * len(part.buckets) for part in entry.parts)
            / BUCKET_BYTES
        )
        if required_buckets > entry.n_buckets:
            rows = merge_fn(self._scan(table, entry.parts))
            level = max(p.level for p in entry.parts)
            entry.n_buckets, entry.parts = math.ceil(4 * required_buckets), []
            self._write(table, rows, level=level + 1)


class Store:
    """A versioned collection of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> Version:
        """Return a snapshot of the latest committed version, unaffected by later commits."""
        return Version(self.spark, self.root, self._manifest()["tables"])

    def read(self, table: str) -> DataFrame:
        """Read a table from the current version."""
        return self.current().read(table)

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._manifest()["batch_id"]

    @contextmanager
    def commit(self, batch_id: int = -1, recipe: str = "") -> Iterator[Commit]:
        """Atomically commit all writes made in the ``with`` block, unless it raises.

        Incremental jobs pass a description of their configuration as ``recipe``.

        Raises:
            ValueError: The store was built with a different ``recipe``, so its data is incompatible.
        """
        previous = self._manifest()
        if recipe and previous["recipe"] not in ("", recipe):
            raise ValueError(
                f"{self.root} holds {previous['recipe']}, not {recipe}; use a new store"
            )
        commit = Commit(self.spark, self.root, previous["tables"])
        yield commit
        manifest = {
            "number": previous["number"] + 1,
            "batch_id": max(batch_id, previous["batch_id"]),
            "recipe": recipe or previous["recipe"],
            "tables": {name: asdict(table) for name, table in commit.tables.items()},
        }
        self._manifest_file(manifest["number"]).create_text(json.dumps(manifest))

    def _manifest_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{number:012d}.json")

    def _manifest(self) -> dict:
        """Load the latest manifest. Numbering has no gaps, so exponential search avoids a listing."""
        number, step = 0, 1
        while step:
            if self._manifest_file(number + step).exists():
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number == 0:
            return {"number": 0, "batch_id": -1, "recipe": "", "tables": {}}
        return json.loads(self._manifest_file(number).read_text())


def compute_changes(old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Diff two sets of distinct rows, setting ``change`` to 1 for inserts and -1 for deletes."""
    inserts = _with_change_sign(new_df, 1)
    return (
        inserts
        if old_df is None
        else _net_changes(inserts.unionByName(_with_change_sign(old_df, -1)))
    )


def _with_change_sign(rows: DataFrame, change: int) -> DataFrame:
    return rows.selectExpr("*", f"bigint({change}) AS change")


def _net_changes(changes: DataFrame) -> DataFrame:
    data_columns = [name for name in changes.columns if name != "change"]
    return (
        changes.groupBy(data_columns)
        .agg(*aliased_columns(change="sum(change)"))
        .where("change <> 0")
    )
