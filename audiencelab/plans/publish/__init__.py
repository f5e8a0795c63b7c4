"""Publishing jobs: loads, layer builds, keyed merges, views, exports and the full build."""
