"""DataFrame transformations that turn exported and buffered counters into rollups."""
