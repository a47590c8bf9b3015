"""Data persistence between steps and runs, always on storage shared by all nodes."""
