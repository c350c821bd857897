"""Generic table operators: keyed upserts, incremental merges, data checks, components."""
