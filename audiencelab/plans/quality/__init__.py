"""Quality jobs: declared column checks, rule checks, freshness and load diagnostics."""
