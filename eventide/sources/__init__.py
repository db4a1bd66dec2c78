"""Table readers, raw-message parsing and distributed stand-in generators."""
