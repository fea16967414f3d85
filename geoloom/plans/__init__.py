"""Jobs: each public ``*_query(spark, data_dir)`` function returns one result DataFrame."""
