"""POI catalog and dictionary: relational forms and derived rules.

The catalog lists POI classes with tag tests, parents and extra attributes;
the dictionary holds, per language, the texts of class names, attribute
labels and attribute values.  Both are small configuration tables; the jobs
below turn them into flat tables used by classification and translation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut
from ..sources.tables import load

# Languages whose texts are produced.
LANGUAGES = ["ru"]


def with_order(catalog: DataFrame) -> DataFrame:
    """Catalog rows with their position in the table (file order)."""
    return catalog.withColumn("pos", F.monotonically_increasing_id())


def catalog_rules(catalog: DataFrame) -> DataFrame:
    """One tag test per (class, k): v is NULL when any value is accepted ('*')."""
    c = catalog.filter(F.size("tags") > 0)
    e = c.select(F.col("name").alias("class"), F.size("tags").alias("n_tests"), F.explode("tags").alias("k", "v0"))
    return e.select("class", "k", F.when(F.col("v0") == "*", None).otherwise(F.col("v0")).alias("v"), "n_tests")


def dictionary_entries(dictionary: DataFrame, languages: list[str] = LANGUAGES) -> DataFrame:
    """Flat dictionary: (lang, kind, key1, key2, text) for classes, attributes, values and the absent text."""
    d = dictionary.filter(F.col("language").isin(languages))
    nul = F.lit(None).cast("string")
    cls = d.select(F.col("language").alias("lang"), F.explode("catalog").alias("key1", "e")).select(
        "lang", F.lit("class").alias("kind"), "key1", nul.alias("key2"), F.col("e.name").alias("text"))
    att = d.select(F.col("language").alias("lang"), F.explode("moretags").alias("key1", "e")).select(
        "lang", F.lit("attr").alias("kind"), "key1", nul.alias("key2"), F.col("e.name").alias("text"))
    val = d.select(F.col("language").alias("lang"), F.explode("class").alias("key1", "m")).select(
        "lang", "key1", F.explode("m").alias("key2", "text")).select(
        "lang", F.lit("value").alias("kind"), "key1", "key2", "text")
    nt = d.select(F.col("language").alias("lang"), F.lit("null").alias("kind"), nul.alias("key1"),
                  nul.alias("key2"), F.col("null_text").alias("text"))
    return cls.unionByName(att).unionByName(val).unionByName(nt)


def tag_line(tags) -> F.Column:
    """Tags as sorted 'k=v' strings joined by ','."""
    return F.array_join(F.array_sort(F.transform(F.map_entries(tags), lambda e: F.concat(e["key"], F.lit("="), e["value"]))), ",")


def catalog_exclusions(catalog: DataFrame) -> DataFrame:
    """Tag pairs excluded from each class so that more specific classes are not counted twice.

    For a class A with more than one tag and a class B whose tag line is a
    substring of A's line, B excludes A's remaining pairs.  Containment is an
    equi-join of B's line with every substring of A's line, so no nested-loop
    join is needed; the last qualifying A in catalog order wins.
    """
    c = with_order(catalog).select("name", "pos", F.size("tags").alias("n"), tag_line(F.col("tags")).alias("line"))
    a = c.filter(F.col("n") > 1).select(F.col("name").alias("a"), F.col("pos").alias("a_pos"),
                                        F.col("line").alias("a_line"))
    ln = F.length("a_line")
    subs = a.withColumn("i", F.explode(F.sequence(F.lit(1), ln))).withColumn(
        "len", F.explode(F.sequence(F.lit(1), ln - F.col("i") + 1))).withColumn(
        "sub", F.substring("a_line", F.col("i"), F.col("len"))).select("a", "a_pos", "a_line", "sub").distinct()
    b = c.filter(F.length("line") > 0).select(F.col("name").alias("b"), F.col("line").alias("b_line"))
    m = subs.join(b, subs["sub"] == b["b_line"]).filter(F.col("a") != F.col("b"))
    win = m.groupBy("b").agg(F.max_by(F.struct("a", "a_line", "b_line"), "a_pos").alias("w"))
    rest = F.replace(F.col("w.a_line"), F.col("w.b_line"), F.lit(""))
    rest = F.replace(rest, F.lit(",,"), F.lit(","))
    rest = F.regexp_replace(rest, r"^,+|,+$", "")
    pieces = win.select("b", F.col("w.a").alias("by_class"), F.explode(F.split(rest, ",")).alias("piece"))
    kv = pieces.withColumn("kv", F.split("piece", "=")).filter(F.size("kv") == 2)
    return kv.select(F.col("b").alias("class"), F.col("kv")[0].alias("k"), F.col("kv")[1].alias("v"), "by_class")


def catalog_tree(catalog: DataFrame, dictionary: DataFrame, lang: str = "ru") -> DataFrame:
    """Every root-to-class path of the class tree with its text and sibling rank.

    Paths grow one level per iteration with a join on the parent name; a
    class already in the path is not added again, so cycles stop.  The number
    of iterations is the depth of the tree.
    """
    names = catalog.select("name")
    texts = dictionary.filter(F.col("language") == lang).select(F.explode("catalog").alias("class", "e")).select(
        "class", F.col("e.name").alias("text"))
    edges = catalog.select(F.col("name").alias("class"), F.explode_outer("parent").alias("parent"))
    edges = edges.join(names.withColumnRenamed("name", "parent"), "parent", "left_semi").unionByName(
        catalog.filter(F.coalesce(F.size("parent"), F.lit(0)) == 0).select(
            F.col("name").alias("class"), F.lit(None).cast("string").alias("parent")))
    level = edges.filter(F.col("parent").isNull()).select(F.array("class").alias("path"), "class")
    out = level
    while True:
        nxt = level.join(edges.withColumnRenamed("class", "child"), level["class"] == F.col("parent")).filter(
            ~F.array_contains("path", F.col("child"))).select(
            F.concat("path", F.array("child")).alias("path"), F.col("child").alias("class"))
        nxt = cut(nxt)
        if nxt.isEmpty():
            break
        out = out.unionByName(nxt)
        level = nxt
    t = out.join(texts, "class", "left")
    from pyspark.sql import Window
    parent_path = F.slice("path", 1, F.size("path") - 1)
    w = Window.partitionBy(parent_path).orderBy(F.col("text").asc_nulls_last(), F.col("class"))
    return t.select("path", F.size("path").alias("depth"), "class", "text",
                    F.row_number().over(w).alias("rank"))


def tree_json(tree: DataFrame) -> DataFrame:
    """The class tree as nested JSON: one row per root, children in rank order.

    Built bottom-up, one level per pass: each node's children are grouped by
    the parent path and sorted by rank.  Passes = depth of the tree.
    """
    max_depth = tree.agg(F.max("depth")).first()[0] or 0
    node = None
    for d in range(max_depth, 0, -1):
        lvl = tree.filter(F.col("depth") == d).select("path", "class", "text", "rank")
        if node is None:
            cur = lvl.withColumn("children", F.lit("[]"))
        else:
            kids = node.groupBy("parent_path").agg(F.array_sort(F.collect_list(F.struct("rank", "json"))).alias("k"))
            cur = lvl.join(kids, lvl["path"] == kids["parent_path"], "left").withColumn(
                "children", F.concat(F.lit("["), F.coalesce(F.array_join(F.transform("k", lambda e: e["json"]), ","),
                                                            F.lit("")), F.lit("]")))
        cur = cur.withColumn("json", F.concat(F.expr("substring(to_json(named_struct('name', class, 'text', text)), "
                                                     "1, length(to_json(named_struct('name', class, 'text', text))) - 1)"),
                                              F.lit(',"children":'), F.col("children"), F.lit("}")))
        node = cut(cur.select(F.slice("path", 1, F.size("path") - 1).alias("parent_path"), "rank", "json"))
    return node.orderBy("rank").select("json")


def write_tree_json(tree: DataFrame, path: str) -> None:
    """Write the nested JSON tree (one root per line) to ``path``."""
    tree_json(tree).coalesce(1).write.mode("overwrite").text(path)


def class_texts(catalog: DataFrame, dictionary: DataFrame, languages: list[str] = LANGUAGES) -> DataFrame:
    """Display name per class with tag tests and language (NULL when the dictionary lacks it)."""
    cls = catalog.filter(F.size("tags") > 0).select(
        F.col("name").alias("class"), F.explode(F.array(*[F.lit(v) for v in languages])).alias("lang"))
    texts = dictionary.filter(F.col("language").isin(languages)).select(
        F.col("language").alias("lang"), F.explode("catalog").alias("class", "e")).select(
        "lang", "class", F.col("e.name").alias("text"))
    return cls.join(texts, ["class", "lang"], "left").select("class", "lang", "text")


def catalog_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tag test per catalog class and key."""
    return catalog_rules(load(spark, data_dir).catalog)


def dictionary_entries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat texts of the configured languages."""
    return dictionary_entries(load(spark, data_dir).dictionary)


def catalog_exclusions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag pairs each class must not hold."""
    return catalog_exclusions(load(spark, data_dir).catalog)


def catalog_tree_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-to-class paths of the class tree with texts and sibling ranks; the nested JSON is written too."""
    from .state import state_path
    t = load(spark, data_dir)
    tree = catalog_tree(t.catalog, t.dictionary)
    write_tree_json(tree, state_path(spark, data_dir, "catalog_tree_json"))
    return tree


def poi_class_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every class with tag tests per configured language."""
    t = load(spark, data_dir)
    return class_texts(t.catalog, t.dictionary)


# Reference SQL (DuckDB, tables as views) stating what the queries above return.
CATALOG_RULES_SQL = """
SELECT name AS class, k, CASE WHEN v = '*' THEN NULL ELSE v END AS v, n_tests
FROM (SELECT name, unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v,
             cardinality(tags) AS n_tests FROM catalog WHERE cardinality(tags) > 0) t
"""

DICTIONARY_ENTRIES_SQL = """
WITH d AS (SELECT * FROM dictionary WHERE language IN ('ru'))
SELECT language AS lang, 'class' AS kind, k AS key1, NULL AS key2, v.name AS text
FROM (SELECT language, unnest(map_keys(catalog)) AS k, unnest(map_values(catalog)) AS v FROM d) t
UNION ALL
SELECT language, 'attr', k, NULL, v.name
FROM (SELECT language, unnest(map_keys(moretags)) AS k, unnest(map_values(moretags)) AS v FROM d) t
UNION ALL
SELECT language, 'value', k1, unnest(map_keys(m)), unnest(map_values(m))
FROM (SELECT language, unnest(map_keys(class)) AS k1, unnest(map_values(class)) AS m FROM d) t
UNION ALL
SELECT language, 'null', NULL, NULL, null_text FROM d
"""

POI_CLASS_TEXTS_SQL = """
SELECT c.name AS class, l.lang, d.catalog[c.name].name AS text
FROM catalog c CROSS JOIN (VALUES ('ru')) AS l(lang)
LEFT JOIN dictionary d ON d.language = l.lang
WHERE cardinality(c.tags) > 0
"""
