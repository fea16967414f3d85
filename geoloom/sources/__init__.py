"""Sources: table scans with fixed schemas, latest versions, way lines, change files."""
