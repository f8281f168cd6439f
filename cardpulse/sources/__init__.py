"""Schemas, readers and writers for the input tables, the topic and the feature stores."""
