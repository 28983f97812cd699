"""DataFrame operators: ingest, windows, ranking, arrival order, lateness, offsets, leaderboards."""
