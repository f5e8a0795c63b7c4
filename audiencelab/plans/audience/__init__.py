"""Audience jobs: filters, facets, headline numbers and segment summaries."""
