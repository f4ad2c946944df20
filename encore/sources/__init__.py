"""Readers for the raw sources (JSON log lines, song documents, file listings)
and the typed staging loads."""
