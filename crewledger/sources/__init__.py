"""Data I/O: table definitions, versioned storage, scratch space and snapshots."""
