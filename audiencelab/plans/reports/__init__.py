"""Reporting jobs: activity, funnels, consent coverage, sketches and mode reconciliation."""
