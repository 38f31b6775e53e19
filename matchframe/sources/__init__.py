"""Table and CSV readers, declared schemas."""
