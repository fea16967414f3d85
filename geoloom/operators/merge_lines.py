"""Line merging: join the segments of a street where exactly two of their ends meet.

Which segments belong to one merged line is found with joins: every segment
takes the smallest key among its neighbours and then follows that key's own
pointer, so even a line of very many segments needs few rounds.  Only the
segments of one merged line, which becomes one value anyway, come together in a
task that puts them in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut, ship_package
from ..sources.tables import LINE


def linked_groups(pairs: DataFrame) -> DataFrame:
    """(a, label): for every key in the pairs (a, b) the smallest key that pairs connect it with."""
    both = cut(pairs.union(pairs.select("b", "a")).distinct())
    labels = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("label"))
    while True:
        near = both.join(labels.toDF("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
        step = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("to"))
        ahead = step.select(F.col("a").alias("to"), F.col("to").alias("end"))
        step = cut(step.join(ahead, "to").select("a", F.col("end").alias("label"), (F.col("end") < F.col("label")).alias("moved")))
        if step.filter("moved").isEmpty():
            return step.drop("moved")
        labels = step.drop("moved")


def chain(lines: list, joints: list[set]) -> list:
    """The points of lines that ``joints`` (of each line, its ends where it goes on) make one line.

    An open line begins at its smaller free end, a closed one at its smallest
    joint, from where it takes the smaller way round.
    """
    lines = [[tuple(p) for p in ln] for ln in lines]
    meeting: dict = {}
    for i, own in enumerate(joints):
        for p in own:
            meeting.setdefault(p, []).append(i)
    free = [(end, ln if end == ln[0] else ln[::-1], i) for i, ln in enumerate(lines) for end in (ln[0], ln[-1]) if end not in joints[i]]
    starts = free or [(end, ln if end == ln[0] else ln[::-1], i) for i, ln in enumerate(lines) for end in (ln[0], ln[-1])]
    _, out, i = min(starts)
    out, used = list(out), {i}
    while out[-1] in joints[i]:
        following = [j for j in meeting[out[-1]] if j not in used]
        if not following:
            break
        i = following[0]
        used.add(i)
        out += (lines[i] if lines[i][0] == out[-1] else lines[i][::-1])[1:]
    return out


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The merged line of each row (group_id, parts), whose parts are the points and joints of its segments."""
    for batch in batches:
        merged = []
        for parts in batch.column(1).to_pylist():
            lines = [[(p["x"], p["y"]) for p in part["points"]] for part in parts]
            merged.append(chain(lines, [{(p["x"], p["y"]) for p in part["joints"]} for part in parts]))
        xy = np.array([p for line in merged for p in line], dtype=float).reshape(-1, 2)
        points = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], names=["x", "y"])
        ends = pa.array(np.cumsum([0, *map(len, merged)]), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, points)], names=["group_id", "points"])


def merge_lines(segments: DataFrame) -> DataFrame:
    """(group_id, points): merged lines of each group of segments (group_id, seg, points).

    Segments are joined at points where exactly two segment ends of their group
    meet.  ``seg`` is unique; every line has at least two points.
    """
    ends = segments.select("group_id", "seg", F.explode(F.array(F.col("points")[0], F.element_at("points", -1))).alias("pt"))
    joints = cut(ends.groupBy("group_id", "pt").agg(F.count("*").alias("n"), F.min("seg").alias("a"), F.max("seg").alias("b"))
                 .filter("n = 2 and a <> b"))
    labels = linked_groups(joints.select("a", "b")).withColumnRenamed("a", "seg")
    own = joints.select(F.explode(F.array("a", "b")).alias("seg"), "pt").groupBy("seg").agg(F.collect_set("pt").alias("joints"))
    ship_package(segments.sparkSession)
    schema = T.StructType([segments.schema["group_id"], T.StructField("points", LINE)])
    # Putting lines in order takes long for few bytes, so the tasks' number doesn't follow from the size.
    tasks = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = segments.select("group_id", "seg", "points").join(labels, "seg").join(own, "seg").repartition(tasks, "label")
    parts = parts.groupBy("label").agg(F.first("group_id").alias("group_id"), F.collect_list(F.struct("points", "joints")).alias("parts"))
    joined = parts.select("group_id", "parts").mapInArrow(_chain_rows, schema)
    return segments.join(labels, "seg", "left_anti").select("group_id", "points").unionByName(joined)
