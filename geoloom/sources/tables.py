"""Scans of the entity tables with explicit schemas.

Every table is read with a fixed schema (never inferred); timestamps stored
without a zone are read as UTC instants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAGS = T.MapType(T.StringType(), T.StringType())
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(POINT)
RINGS = T.ArrayType(LINE)

SCHEMAS: dict[str, T.StructType] = {
    "nodes": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("version", T.IntegerType()),
        T.StructField("user_id", T.IntegerType()), T.StructField("tstamp", T.TimestampType()),
        T.StructField("changeset_id", T.LongType()), T.StructField("tags", TAGS),
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
    ]),
    "ways": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("version", T.IntegerType()),
        T.StructField("user_id", T.IntegerType()), T.StructField("tstamp", T.TimestampType()),
        T.StructField("changeset_id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
        T.StructField("tags", TAGS),
    ]),
    "way_nodes": T.StructType([
        T.StructField("way_id", T.LongType()), T.StructField("node_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
    ]),
    "relations": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("version", T.IntegerType()),
        T.StructField("user_id", T.IntegerType()), T.StructField("tstamp", T.TimestampType()),
        T.StructField("changeset_id", T.LongType()), T.StructField("updated_at", T.TimestampType()),
        T.StructField("tags", TAGS),
    ]),
    "relation_members": T.StructType([
        T.StructField("relation_id", T.LongType()), T.StructField("member_id", T.LongType()),
        T.StructField("member_type", T.StringType()), T.StructField("member_role", T.StringType()),
        T.StructField("seq", T.IntegerType()),
    ]),
    "deleted_entries": T.StructType([
        T.StructField("type", T.StringType()), T.StructField("osm_id", T.LongType()),
        T.StructField("deleted_at", T.TimestampType()),
    ]),
    "changes": T.StructType([
        T.StructField("feed", T.StringType()), T.StructField("feed_day", T.DateType()),
        T.StructField("op", T.StringType()), T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()), T.StructField("version", T.IntegerType()),
        T.StructField("user_id", T.IntegerType()), T.StructField("changeset_id", T.LongType()),
        T.StructField("tstamp", T.TimestampType()), T.StructField("tags", TAGS),
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
        T.StructField("nd", T.ArrayType(T.LongType())),
        T.StructField("members", T.ArrayType(T.StructType([
            T.StructField("type", T.StringType()), T.StructField("ref", T.LongType()),
            T.StructField("role", T.StringType()),
        ]))),
    ]),
    "catalog": T.StructType([
        T.StructField("name", T.StringType()), T.StructField("parent", T.ArrayType(T.StringType())),
        T.StructField("tags", TAGS),
        T.StructField("moretags", T.MapType(T.StringType(), T.StructType([
            T.StructField("tag", T.StringType()), T.StructField("type", T.StringType()),
            T.StructField("class", T.StringType()),
        ]))),
    ]),
    "dictionary": T.StructType([
        T.StructField("language", T.StringType()),
        T.StructField("catalog", T.MapType(T.StringType(), T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("moretags", T.MapType(T.StringType(), T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("class", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
        T.StructField("null_text", T.StringType()),
    ]),
    "build_state": T.StructType([
        T.StructField("name", T.StringType()), T.StructField("nupd", T.StringType()),
        T.StructField("ndel", T.StringType()),
    ]),
    "search_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("text", T.StringType()),
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
    ]),
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as parquet at ``path`` with the schema of ``name``.

    Columns are cast to the declared types, so zone-less timestamps become
    instants in the session zone (UTC) and no type is ever inferred.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Tables:
    """Lazy access to the tables of one data folder (``<dir>/<name>.parquet``)."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, f"{self.root}/{name}.parquet", name)
        return self._cache[name]

    @property
    def members(self) -> DataFrame:
        return self.relation_members

    @property
    def deleted(self) -> DataFrame:
        return self.deleted_entries


def load(spark: SparkSession, root: str) -> Tables:
    """Tables of the data folder ``root``; applies the session settings the jobs need."""
    from ..session import configure
    configure(spark)
    return Tables(spark, root)
