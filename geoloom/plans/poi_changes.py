"""Which POIs opened, closed, moved or changed their details through the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import great_circle
from ..session import cut
from ..sources.entities import ScopedSnapshot
from ..sources.tables import Tables, load
from .poi import CatalogConfig, Poi, config_for
from .state import EntityState, state_path
from .updates import expand_keys

# Metres. A POI that moves by no more counts as unmoved.
MOVED = 1.0


def poi_changes(before: Tables, after: Tables, keys: DataFrame, config: CatalogConfig) -> DataFrame:
    """(osm_key, class, status, name_before, name_after, moved_m) of every POI that differs between two states.

    ``keys`` (osm_key) names the entities changed in between.  Only these, the
    ways through them and the relations with such ways are classified, on both
    sides.  ``status`` is 'opened', 'closed' or 'changed'; ``moved_m`` is null
    where the entity has no point on one side.
    """
    scope = cut(expand_keys(keys, before, after))
    sides = [Poi(ScopedSnapshot(t, scope), config, scope=scope) for t in (before, after)]
    rows, details = [], []
    for name, side in zip(("before", "after"), sides, strict=True):
        side.classified = cut(side.classified)
        rows.append(side.poi_classes.select("osm_key", "class", F.lit(True).alias(f"in_{name}")))
        details.append(side.contacts.join(side.positions, "osm_key").select(
            "osm_key", F.struct(*[c for c in side.contacts.columns if c != "osm_key"]).alias(name), F.struct("cx", "cy").alias(f"at_{name}")))
    both = rows[0].join(rows[1], ["osm_key", "class"], "full").join(details[0], "osm_key", "left").join(details[1], "osm_key", "left")
    here, there = F.col("at_before"), F.col("at_after")
    metres = great_circle(here["cx"], here["cy"], there["cx"], there["cy"])
    appeared = here["cx"].isNull() != there["cx"].isNull()
    differs = ~F.col("before").eqNullSafe(F.col("after")) | appeared | F.coalesce(metres > MOVED, F.lit(False))
    status = F.when(F.col("in_before").isNull(), "opened").when(F.col("in_after").isNull(), "closed").when(differs, "changed")
    return both.select(
        "osm_key", "class", status.alias("status"), F.when(F.col("in_before"), F.col("before.name_ru")).alias("name_before"),
        F.when(F.col("in_after"), F.col("after.name_ru")).alias("name_after"),
        F.when(metres <= MOVED, 0.0).otherwise(metres).alias("moved_m")).where("status is not null")


def poi_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """POIs opened, closed or changed by the change feed."""
    t = load(spark, data_dir)
    after = EntityState(spark, data_dir, state_path(spark, data_dir)).apply(t.changes)
    keys = t.changes.select(F.concat(F.substring("type", 1, 1), F.col("id").cast("string")).alias("osm_key")).distinct()
    return poi_changes(t, after, keys, config_for(t))
