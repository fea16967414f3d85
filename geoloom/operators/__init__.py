"""Operators Spark lacks: ring assembly, line merging and the area-cover join."""
