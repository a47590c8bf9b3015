"""Readers for input tables, the export inbox, registry documents and accounting files."""
