"""Tag-map predicates, name rules and address texts as Column builders.

Tag maps are MAP<STRING,STRING>; a missing key reads as NULL, and a NULL map
makes every test NULL (not selected).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag(k: str, tags: str = "tags") -> Column:
    """Value of key ``k`` (NULL when absent)."""
    return F.col(tags)[k]


def tag_eq(k: str, v: str, tags: str = "tags") -> Column:
    """Tag ``k`` holds value ``v`` exactly."""
    return F.coalesce(F.col(tags)[k] == v, F.lit(False))


def tag_has(k: str, tags: str = "tags") -> Column:
    """Key ``k`` is present, whatever its value (NULL value included)."""
    return F.coalesce(F.map_contains_key(F.col(tags), k), F.lit(False))


def tag_defined(k: str, tags: str = "tags") -> Column:
    """Key ``k`` is present with a non-NULL value."""
    return F.col(tags)[k].isNotNull()


def tag_in(k: str, values: list[str], tags: str = "tags") -> Column:
    """Tag ``k`` holds one of ``values``."""
    return F.coalesce(F.col(tags)[k].isin(values), F.lit(False))


def is_admin(level: str, tags: str = "tags") -> Column:
    """Administrative boundary of ``level`` drawn as a boundary or multipolygon relation."""
    return tag_eq("admin_level", level, tags) & tag_in("type", ["boundary", "multipolygon"], tags)


# place values of the two settlement levels
CITY_PLACES = ["town", "city"]
VILLAGE_PLACES = ["village", "hamlet", "allotments"]


def short_name(tags: str = "tags") -> Column:
    """Name of an administrative area: name:ru, else name, else place_name."""
    t = F.col(tags)
    return F.coalesce(t["name:ru"], t["name"], t["place_name"])


def full_name_tag(tags: str = "tags") -> Column:
    """Name of a settlement: full_name:ru, full_name, name:ru, name, place_name."""
    t = F.col(tags)
    return F.coalesce(t["full_name:ru"], t["full_name"], t["name:ru"], t["name"], t["place_name"])


def way_nameable(tags: str = "tags") -> Column:
    """A settlement way qualifies only with one of full_name:ru, full_name, name, place_name."""
    t = F.col(tags)
    return F.coalesce(t["full_name:ru"], t["full_name"], t["name"], t["place_name"]).isNotNull()


def house_text(tags: str = "tags") -> Column:
    """Display text of a house number.

    'дом ' + addr:housenumber with ' к' turned into ' корпус ' and then ' с'
    into ' строение ', + ' литер ' + addr:letter when that key exists.  NULL
    without a house number; a letter key with NULL value also gives NULL.
    """
    t = F.col(tags)
    hn = F.replace(F.replace(t["addr:housenumber"], F.lit(" к"), F.lit(" корпус ")),
                   F.lit(" с"), F.lit(" строение "))
    letter = F.when(tag_has("addr:letter", tags), F.concat(F.lit(" литер "), t["addr:letter"])).otherwise(F.lit(""))
    return F.concat(F.lit("дом "), hn, letter)


def house_type(text: Column) -> Column:
    """40 for a house number with an extension (корпус, строение, литер), else 35."""
    ext = text.like("%орпу%") | text.like("%троени%") | text.like("%ите%")
    return F.when(F.coalesce(ext, F.lit(False)), F.lit(40)).otherwise(F.lit(35))
