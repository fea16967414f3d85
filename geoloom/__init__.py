"""geoloom: a Spark-native address gazetteer and POI engine for map entities.

The library turns map entities (nodes, ways, relations and their free-form tag
maps) into an address gazetteer (country, region, district, city, village,
street, house) and a classified table of points of interest, answers batch
reverse-geocoding and text-search requests, and keeps results current from a
change feed.  Every job is expressed with the DataFrame API so that Catalyst
plans it; grouped pandas functions are used only for ring and line assembly.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
