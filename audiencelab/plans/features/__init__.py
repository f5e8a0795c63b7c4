"""Feature jobs: staging, consent, metrics, flags and segment marts."""
