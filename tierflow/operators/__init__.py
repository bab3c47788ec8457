"""DataFrame -> DataFrame transforms and reports. Nothing here writes."""
