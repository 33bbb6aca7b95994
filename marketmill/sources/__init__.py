"""Table readers, verified writes and atomic multi-table publishing."""
