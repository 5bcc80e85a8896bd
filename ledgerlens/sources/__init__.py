"""Table readers, schemas and writers."""
