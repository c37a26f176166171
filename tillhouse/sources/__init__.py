"""Table I/O and storage management."""
