"""Lasting tables of a stream job, kept by day.

A :class:`Store` holds the newest row of every key.  Its rows lie in slots, one
for each day and share of the keys.  A micro-batch reads only the slots that it
touches and adds its changed rows to them as a new layer of files; once a slot has
many layers they are merged into one.  So the cost of a micro-batch follows from
what it touches, however long the job has been running.

Which files make up all the stores is written last, in one small manifest: the
micro-batch's edition.  A micro-batch that stopped half-way has none and is done
again; one that has it is over.  Finished days can be moved to an archive, of which
a manifest keeps one name to a day.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .kvstore import latest_by_key, read_paths


@dataclass(frozen=True)
class Store:
    """A table of the newest row for each of ``keys``; ``columns`` is its schema as DDL.

    Rows are dealt to slots by ``day``, where ``by_day`` says so, and by a hash of
    the column ``spread``.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    spread: str
    by_day: bool = True

    def slot(self, shares: int, day: Column | None = None) -> Column:
        """The slot of a row; ``day`` replaces its own day."""
        return self.slot_of(F.col("day") if day is None else day, self.share(shares))

    def share(self, shares: int) -> Column:
        return F.pmod(F.xxhash64(self.spread), F.lit(shares))

    def slot_of(self, day: Column, share: Column) -> Column:
        return F.concat_ws(".", F.coalesce(day, F.lit("none")) if self.by_day else F.lit("all"), share)


def day_of(slot: str) -> str:
    return slot.rpartition(".")[0]


class Folder:
    """Small files and listings below a job's root, on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self.root, self._jvm = root.rstrip("/"), spark.sparkContext._jvm
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, name: str) -> list[str]:
        return sorted(f.getPath().getName() for f in self._files.listStatus(self._path(name))) if self.exists(name) else []

    def load(self, name: str) -> dict:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def save(self, name: str, content: dict) -> None:
        """Write a file that appears whole or not at all."""
        partial = f"{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._path(partial), False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        if not self._files.rename(self._path(partial), self._path(name)):
            raise RuntimeError(f"could not write {name} below {self.root}")

    def remove(self, name: str) -> None:
        self._files.delete(self._path(name), True)


@dataclass
class Run:
    """What one run of a job has written, so that it can remove what it has replaced itself.

    Replaced files stay for ``keep`` more editions, for readers that have just begun.
    """

    keep: int = 20
    made: set[str] = field(default_factory=set)
    replaced: deque[tuple[int, str]] = field(default_factory=deque)


def _manifest(version: int) -> str:
    return f"editions/{version // 1000}/{version}"


def newest_edition(folder: Folder) -> int | None:
    """The newest edition's version, found in a number of look-ups that grows with its logarithm.

    Micro-batches take all even versions in turn; an odd one may follow each.
    """
    if not folder.exists(_manifest(0)):
        return 1 if folder.exists(_manifest(1)) else None
    low, high = 0, 1
    while folder.exists(_manifest(2 * high)):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if folder.exists(_manifest(2 * middle)) else (low, middle)
    return 2 * low + folder.exists(_manifest(2 * low + 1))


def next_version(folder: Folder) -> int:
    """The version of the micro-batch, or run, after the newest."""
    newest = newest_edition(folder)
    return 0 if newest is None else newest // 2 * 2 + 2


class Edition:
    """The stores below ``root`` as micro-batch ``version`` finds and changes them; :meth:`commit` makes it last.

    ``state`` is a small dictionary that goes from edition to edition.
    """

    def __init__(self, spark: SparkSession, root: str, version: int, shares: int = 4, run: Run | None = None, merge_after: int = 8):
        self.spark, self.version, self.run, self.merge_after = spark, version, run or Run(), merge_after
        self.folder = Folder(spark, root)
        self.done = self.folder.exists(_manifest(version))
        before = next((v for v in (version, version - 1, version - 2) if v >= 0 and self.folder.exists(_manifest(v))), None)
        found = {} if before is None else self.folder.load(_manifest(before))
        self.layers: dict[str, dict[str, list[str]]] = found.get("layers", {})
        self.archived: dict[str, str] = found.get("archived", {})
        self.state: dict = found.get("state", {})
        self.shares: int = found.get("shares", shares)
        self.stamp = f"{version}-{uuid.uuid4().hex[:12]}"

    def _write(self, rows: DataFrame, name: str, partition: list[str]) -> str:
        self.run.made.add(name)
        rows.write.partitionBy(*partition).parquet(f"{self.folder.root}/{name}")
        return name

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table that only grows; returns them as written."""
        path = f"{self.folder.root}/{self._write(rows, f'{table}/{self.stamp}', [])}"
        return self.spark.read.schema(rows.schema).parquet(path)

    def appended(self, table: str, stamp: str, schema: str) -> DataFrame:
        """What an earlier edition, known by its stamp, added to a table."""
        return self.spark.read.schema(schema).parquet(f"{self.folder.root}/{table}/{stamp}")

    def touched(self, rows: DataFrame, *stores: Store) -> dict[str, list[str]]:
        """For each store the slots that ``rows`` belong to: at most one to a day and share."""
        days = F.col("day") if any(store.by_day for store in stores) else F.lit(None)
        shares = {store.spread: store.share(self.shares).alias(f"share of {store.spread}") for store in stores}
        met = rows.select(days.alias("day"), *shares.values()).distinct()  # slots are named once their days and shares are few
        found = met.select(*[store.slot_of(F.col("day"), F.col(f"share of {store.spread}")).alias(store.name) for store in stores]).collect()
        return {store.name: sorted({row[store.name] for row in found}) for store in stores}

    def read(self, store: Store, slots: Iterable[str] | None = None) -> DataFrame:
        """The rows in some slots of a store, or in all that aren't archived."""
        layers = self.layers.get(store.name, {})
        wanted = layers if slots is None else layers.keys() & set(slots)
        return read_layers(self.spark, self.folder.root, store, {slot: layers[slot] for slot in wanted})

    def change(self, store: Store, changed: DataFrame) -> DataFrame:
        """Add new or changed rows to a store; returns them as written."""
        name = self._store(store, changed, f"{store.name}/{self.stamp}")
        layers = self.layers.setdefault(store.name, {})
        touched = self._slots_in(name)
        for slot in touched:
            layers.setdefault(slot, []).append(name)
        self._merge(store, [slot for slot in touched if len(layers[slot]) > self.merge_after], f"{store.name}/{self.stamp}-merged")
        return read_paths(self.spark, [f"{self.folder.root}/{name}/slot={slot}" for slot in touched], store.columns)

    def _store(self, store: Store, rows: DataFrame, name: str) -> str:
        rows = rows.select(*StructType.fromDDL(store.columns).names, F.lit(self.version).cast("long").alias("version"), store.slot(self.shares).alias("slot"))
        return self._write(rows.repartition("slot"), name, ["slot"])

    def _slots_in(self, name: str) -> list[str]:
        return [part.removeprefix("slot=") for part in self.folder.names(name) if part.startswith("slot=")]

    def _merge(self, store: Store, slots: list[str], name: str) -> None:
        if slots:
            self._store(store, self.read(store, slots), name)
            for slot in slots:
                self.run.replaced += [(self.version, f"{old}/slot={slot}") for old in self.layers[store.name][slot] if old in self.run.made]
                self.layers[store.name][slot] = [name]

    def reopen(self, days: Iterable[str]) -> None:
        """Bring archived days back, so that late rows can change them."""
        for day in self.archived.keys() & set(days):
            for store, slots in self.folder.load(self.archived.pop(day)).items():
                self.layers.setdefault(store, {}).update(slots)

    def archive(self, stores: Iterable[Store], is_over: Callable[[str], bool]) -> None:
        """Move the days that are over out of ``stores``; each of their slots becomes one layer of the archive."""
        moved: dict[str, dict[str, dict[str, list[str]]]] = {}
        for store in stores:
            layers = self.layers.get(store.name, {})
            over = [slot for slot in layers if is_over(day_of(slot))]
            self._merge(store, [slot for slot in over if not (len(layers[slot]) == 1 and layers[slot][0].startswith("archive/"))],
                        f"archive/{store.name}/{self.stamp}")
            for slot in over:
                moved.setdefault(day_of(slot), {}).setdefault(store.name, {})[slot] = layers.pop(slot)
        for day, content in moved.items():
            self.archived[day] = f"archive/days/{day}/{self.stamp}"
            self.folder.save(self.archived[day], content)

    def commit(self) -> None:
        """Make this edition the newest, then remove what this run replaced some editions ago."""
        self.folder.save(_manifest(self.version), {"stamp": self.stamp, "shares": self.shares, "layers": self.layers, "archived": self.archived, "state": self.state})
        while self.run.replaced and self.run.replaced[0][0] < self.version - 2 * self.run.keep:
            self.folder.remove(self.run.replaced.popleft()[1])


def read_layers(spark: SparkSession, root: str, store: Store, layers: dict[str, list[str]]) -> DataFrame:
    """The newest row of every key in the given slots."""
    columns = StructType.fromDDL(store.columns).names
    single, several = [], []
    for slot, names in layers.items():
        (single if len(names) == 1 else several).extend(f"{root}/{name}/slot={slot}" for name in names)
    rows = read_paths(spark, single, store.columns)  # one layer holds a key once
    if several:
        newest = latest_by_key(read_paths(spark, several, f"{store.columns}, version bigint"), list(store.keys), [c for c in columns if c not in store.keys]).select(*columns)
        rows = rows.unionByName(newest) if single else newest
    return rows


def read_store(spark: SparkSession, root: str, store: Store, archived: bool | None = None) -> DataFrame:
    """A store as the newest edition left it: all of it, or only what is or isn't archived."""
    folder = Folder(spark, root)
    newest = newest_edition(folder)
    found = {} if newest is None else folder.load(_manifest(newest))
    layers: dict[str, list[str]] = {}
    if archived is not True:
        layers |= found.get("layers", {}).get(store.name, {})
    if archived is not False:
        for name in found.get("archived", {}).values():
            layers |= folder.load(name).get(store.name, {})
    return read_layers(spark, folder.root, store, layers)


def read_appended(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """All rows that finished editions added to a table."""
    folder = Folder(spark, root)
    newest, tries = newest_edition(folder), {}
    for stamp in folder.names(table):
        tries.setdefault(int(stamp.partition("-")[0]), []).append(stamp)
    stamps = [found[0] if len(found) == 1 else folder.load(_manifest(version))["stamp"]
              for version, found in tries.items() if newest is not None and version <= newest]
    return read_paths(spark, [f"{folder.root}/{table}/{stamp}" for stamp in stamps], schema)
