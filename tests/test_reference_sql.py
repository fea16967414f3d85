"""Queries whose result SQL can state, compared with DuckDB on the same tables."""

import pytest

from geoloom.plans import addresses, catalog, changes

from .compare import duck, spark_rows

CASES = [
    ("latest_changes", changes.latest_changes_query, changes.LATEST_CHANGES_SQL),
    ("latest_entity_versions", changes.latest_entity_versions_query, changes.LATEST_ENTITY_VERSIONS_SQL),
    ("feed_days", changes.feed_days_query, changes.FEED_DAYS_SQL),
    ("build_watermark", changes.build_watermark_query, changes.BUILD_WATERMARK_SQL),
    ("load_watermark_windows", changes.load_watermark_windows_query, changes.LOAD_WATERMARK_WINDOWS_SQL),
    ("changed_entity_keys", changes.changed_entity_keys_query, changes.CHANGED_ENTITY_KEYS_SQL),
    ("dangling_references", changes.dangling_references_query, changes.DANGLING_REFERENCES_SQL),
    ("build_date_upsert", changes.build_date_upsert_query, changes.BUILD_DATE_UPSERT_SQL),
    ("apply_change_feed", changes.apply_change_feed_query, changes.APPLY_CHANGE_FEED_SQL),
    ("catalog_rules", catalog.catalog_rules_query, catalog.CATALOG_RULES_SQL),
    ("dictionary_entries", catalog.dictionary_entries_query, catalog.DICTIONARY_ENTRIES_SQL),
    ("poi_class_texts", catalog.poi_class_texts_query, catalog.POI_CLASS_TEXTS_SQL),
    ("house_nodes", addresses.house_nodes_query, addresses.HOUSE_NODES_SQL),
    ("house_ways", addresses.house_ways_query, addresses.HOUSE_WAYS_SQL),
    ("street_segments", addresses.street_segments_query, addresses.STREET_SEGMENTS_SQL),
    ("house_number_texts", addresses.house_number_texts_query, addresses.HOUSE_NUMBER_TEXTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    got = spark_rows(query(spark, sf001))
    want = duck(sf001, sql)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    got = spark_rows(query(spark, odd_dir))
    want = duck(odd_dir, sql)
    assert got == want
