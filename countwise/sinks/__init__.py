"""Outputs: report lines (``reports``), report, split-set and quarantine
writers plus the versioned keyed upsert table (``writers``), and the ratings
upsert built on it (``upserts``)."""
