"""Raw inputs, declared schemas, and readers and writers of stored tables."""
