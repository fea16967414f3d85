"""Read daily change files (OSM change XML, gzip or plain) into the change-feed table.

A change file holds ``<create>``, ``<modify>`` and ``<delete>`` blocks, each
with ``<node>``, ``<way>`` and ``<relation>`` elements.  Files are named
``<feed>-<yymmdd>.osc.gz``: the area feed and the day the file covers.

Each operation is read with Spark's XML source and a fixed schema (an
inferred schema would turn a single child element into a struct instead of
an array), then the three entity arrays are exploded into one row per change.
Gzip files are split per file, so a day of many areas spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import SCHEMAS

OPS = ["create", "modify", "delete"]
# Default file name: feed name, a dash, the day as yymmdd, then .osc or .osc.gz.
FILE_NAME_PATTERN = r"([^/]+)-(\d{6})\.osc(\.gz)?$"

_S = T.StringType()
_TAGS = T.ArrayType(T.StructType([T.StructField("_k", _S), T.StructField("_v", _S)]))


def _entity(extra: list[T.StructField]) -> T.StructType:
    return T.StructType([
        T.StructField("_id", T.LongType()), T.StructField("_version", T.IntegerType()),
        T.StructField("_timestamp", _S), T.StructField("_uid", T.IntegerType()),
        T.StructField("_changeset", T.LongType()), T.StructField("tag", _TAGS), *extra])


NODE = _entity([T.StructField("_lat", T.DoubleType()), T.StructField("_lon", T.DoubleType())])
WAY = _entity([T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())])))])
RELATION = _entity([T.StructField("member", T.ArrayType(T.StructType([
    T.StructField("_type", _S), T.StructField("_ref", T.LongType()), T.StructField("_role", _S)])))])
BLOCK = T.StructType([T.StructField("node", T.ArrayType(NODE)), T.StructField("way", T.ArrayType(WAY)),
                      T.StructField("relation", T.ArrayType(RELATION))])


def _tags(op: Column) -> Column:
    m = F.map_from_entries(F.transform(F.col("e.tag"), lambda t: F.struct(t["_k"], t["_v"])))
    empty = F.create_map().cast("map<string,string>")
    return F.when(op == "delete", F.lit(None).cast("map<string,string>")).otherwise(F.coalesce(m, empty))


def _common(op: str, etype: str) -> list[Column]:
    opc = F.lit(op)
    return [opc.alias("op"), F.lit(etype).alias("type"), F.col("e._id").alias("id"),
            F.col("e._version").alias("version"), F.col("e._uid").alias("user_id"),
            F.col("e._changeset").alias("changeset_id"),
            F.col("e._timestamp").cast("timestamp").alias("tstamp"), _tags(opc).alias("tags")]


def read_change_files(spark: SparkSession, paths: str | list[str],
                      name_pattern: str = FILE_NAME_PATTERN) -> DataFrame:
    """The change-feed table (schema of ``changes``) of the change files at ``paths``.

    ``paths`` are files, folders or globs.  ``name_pattern`` is a regular
    expression on the file path whose first group is the feed name and second
    the day (yymmdd).  Deletes carry NULL tags, position, node list and
    members; other changes without tags get an empty map.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    nul_d = F.lit(None).cast("double")
    nul_nd = F.lit(None).cast("array<bigint>")
    members_t = SCHEMAS["changes"]["members"].dataType
    parts = []
    for op in OPS:
        block = (spark.read.format("xml").option("rowTag", op).option("ignoreSurroundingSpaces", "false")
                 .schema(BLOCK).load(paths)
                 .select("*", F.col("_metadata.file_path").alias("_path")))
        src = [F.regexp_extract("_path", name_pattern, 1).alias("feed"),
               F.to_date(F.regexp_extract("_path", name_pattern, 2), "yyMMdd").alias("feed_day")]
        live = op != "delete"
        n = block.select(*src, F.explode("node").alias("e")).select(
            "feed", "feed_day", *_common(op, "node"),
            (F.col("e._lon") if live else nul_d).alias("x"), (F.col("e._lat") if live else nul_d).alias("y"),
            nul_nd.alias("nd"), F.lit(None).cast(members_t).alias("members"))
        nd = F.coalesce(F.transform(F.col("e.nd"), lambda r: r["_ref"]), F.array().cast("array<bigint>"))
        w = block.select(*src, F.explode("way").alias("e")).select(
            "feed", "feed_day", *_common(op, "way"), nul_d.alias("x"), nul_d.alias("y"),
            (nd if live else nul_nd).alias("nd"), F.lit(None).cast(members_t).alias("members"))
        mem = F.coalesce(F.transform(F.col("e.member"), lambda m: F.struct(
            m["_type"].alias("type"), m["_ref"].alias("ref"), m["_role"].alias("role"))),
            F.array().cast(members_t))
        r = block.select(*src, F.explode("relation").alias("e")).select(
            "feed", "feed_day", *_common(op, "relation"), nul_d.alias("x"), nul_d.alias("y"),
            nul_nd.alias("nd"), (mem if live else F.lit(None).cast(members_t)).alias("members"))
        parts += [n, w, r]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cols = [f.name for f in SCHEMAS["changes"].fields]
    return out.select([F.col(c).cast(SCHEMAS["changes"][c].dataType).alias(c) for c in cols])
