"""Parquet tables that change together.

A load writes its rows to new folders and ends by publishing one small commit
file, which names the folders of every table.  Readers follow the newest commit,
so they see all of a load or nothing, an interrupted load leaves nothing behind
that anyone reads, and an earlier state can be restored.

A table is a list of layers.  An upsert adds a layer with only its own rows; on
reading, a key's newest layer wins.  A layer that isn't at least twice as large
as the next newer one is merged with it, so a row is rewritten a few times in
its life, not every night.  Commits also hold each layer's key range: looking
for keys of a batch opens only layers that can have them.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class CommitConflict(RuntimeError):
    """Another load has published since this one began."""


class CommittedTables:
    """All tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/{name}")
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), path

    def numbers(self) -> list[int]:
        """Numbers of all commits, oldest first."""
        files, folder = self._file("")
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def state(self, number: int | None = None) -> dict:
        """Commit ``number``, the newest by default; an empty one if there is none."""
        number = max(self.numbers(), default=0) if number is None else number
        if not number:
            return {"number": 0, "tables": {}, "loaded": {}}
        files, path = self._file(f"{number:08d}.json")
        stream = files.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def publish(self, state: dict, after: int) -> int:
        """Make ``state`` the newest commit, provided that ``after`` still is."""
        number = after + 1
        files, target = self._file(f"{number:08d}.json")
        _, draft = self._file(f"{uuid.uuid4().hex}.draft")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(state | {"number": number}).encode()))
        stream.close()
        if max(self.numbers(), default=0) != after or not files.rename(draft, target):
            raise CommitConflict(f"commit {number} of {self.root} was published by another load")
        return number

    def begin(self, empty: bool = False) -> Load:
        """Start a load on top of the newest commit, or one that replaces everything."""
        return Load(self, self.state(), empty)

    def read(self, table: str, number: int | None = None) -> DataFrame | None:
        return Load(self, self.state(number), False).read(table)

    def differing(self, table: str, before: int, after: int) -> list[DataFrame]:
        """The table's rows as of two commits, without rows that both read from the same layers."""
        loads = [Load(self, self.state(number), False) for number in (before, after)]
        paths = [{layer["path"] for layer in load.tables[table]["layers"]} for load in loads]
        return [load.read_apart(table, paths[0] & paths[1], paths[0] ^ paths[1]) for load in loads]

    def restore(self, number: int) -> int:
        """Return all tables to commit ``number`` (0: no tables) by publishing its content again."""
        state = self.state(number) if number else {"tables": {}, "loaded": {}}
        return self.publish(state, max(self.numbers(), default=0))


class Load:
    """Changes to tables that become visible to others by ``commit``."""

    def __init__(self, store: CommittedTables, base: dict, empty: bool):
        self.store, self.spark, self.base = store, store.spark, base["number"]
        self.tables: dict[str, dict] = {} if empty else dict(base["tables"])
        self.loaded: dict[str, str] = {} if empty else dict(base["loaded"])

    def _layer(self, table: str, df: DataFrame, key: str | None) -> dict:
        path = f"{self.store.root}/{table}/{uuid.uuid4().hex}"
        if key is not None:
            df = df.repartition(key).sortWithinPartitions(key)
        ends = [F.min(key).cast("string").alias("low"), F.max(key).cast("string").alias("high")] if key else []
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows"), *ends).write.parquet(path)
        return {"path": path, **written.get}

    def _rows(self, table: str, layers: list[dict]) -> DataFrame:
        """Current rows of ``layers``, oldest first."""
        schema, key = StructType.fromJson(self.tables[table]["schema"]), self.tables[table]["key"]
        parts = [self.spark.read.schema(schema).parquet(layer["path"]) for layer in layers]
        if not self.tables[table]["replaces"] or len(parts) == 1:
            return reduce(DataFrame.unionByName, parts)
        changes = parts[1]
        if len(parts) > 2:
            numbered = reduce(DataFrame.unionByName, [part.withColumn("_layer", F.lit(number)) for number, part in enumerate(parts[1:])])
            newest = Window.partitionBy(key).orderBy(F.desc("_layer"))
            changes = numbered.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_layer", "_newest")
        return parts[0].join(changes.select(key), key, "left_anti").select(parts[0].columns).unionByName(changes)

    def read(self, table: str) -> DataFrame | None:
        """The table as this load has left it; None if there is none."""
        return self._rows(table, self.tables[table]["layers"]) if table in self.tables else None

    def read_near(self, table: str, keys: DataFrame) -> DataFrame | None:
        """Rows of a table with a numeric key that lie within the range of ``keys`` (one column), opening only layers that reach into it."""
        if table not in self.tables:
            return None
        key, layers = self.tables[table]["key"], self.tables[table]["layers"]
        low, high = keys.agg(F.min(keys.columns[0]), F.max(keys.columns[0])).first()
        near = [layer for layer in layers if low is not None and layer["rows"] and int(layer["low"]) <= high and int(layer["high"]) >= low]
        return self._rows(table, near or layers[:1]).where(F.col(key).between(low, high) if near else F.lit(False))

    def read_apart(self, table: str, shared: set[str], others: set[str]) -> DataFrame:
        """Rows of a table outside the layers ``shared``, and those in them whose key an upsert wrote to one of the layers ``others`` too."""
        layers, key = self.tables[table]["layers"], self.tables[table]["key"]
        if not shared:
            return self.read(table)
        if self.tables[table]["replaces"] and others:
            touched = self.spark.read.schema(StructType.fromJson(self.tables[table]["schema"])).parquet(*sorted(others)).select(key)
            return self.read(table).join(touched, key, "left_semi")
        own = [layer for layer in layers if layer["path"] not in shared]
        return self._rows(table, own or layers[:1]).where(F.lit(bool(own)))

    def _add(self, table: str, df: DataFrame, key: str | None, before: list[dict], replaces: bool) -> DataFrame:
        layer = self._layer(table, df, key)
        layers = [*before, layer] if layer["rows"] or not before else before
        self.tables[table] = {"schema": df.schema.jsonValue(), "key": key, "replaces": replaces, "layers": layers}
        while len(layers) > 1 and layers[-2]["rows"] < 2 * layers[-1]["rows"]:
            layers = [*layers[:-2], self._layer(table, self._rows(table, layers[-2:]), key)]
        self.tables[table]["layers"] = layers
        return self.spark.read.schema(df.schema).parquet(layer["path"])

    def _layers(self, table: str) -> list[dict]:
        return self.tables[table]["layers"] if table in self.tables else []

    def replace(self, table: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Replace the whole table; returns it read back."""
        return self._add(table, df, key, [], False)

    def append(self, table: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Add rows; returns only these, read back.  ``key`` names a column that ``read_near`` will look for."""
        return self._add(table, df, key, self._layers(table), False)

    def upsert(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Add rows and replace those with the same key; returns only the rows written, read back.

        Each key occurs once in ``df``, and none is NULL.
        """
        return self._add(table, df, key, self._layers(table), True)

    def commit(self) -> int:
        """Publish all changes at once."""
        return self.store.publish({"tables": self.tables, "loaded": self.loaded}, self.base)
