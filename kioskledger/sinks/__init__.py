"""Writers for user-facing output files. Each writes to a folder that must not exist yet."""
