"""Typed scans, CSV import/export and the versioned table store."""
