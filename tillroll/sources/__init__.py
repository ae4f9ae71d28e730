"""Table schemas, readers and writers, the versioned store and the batch generator."""
