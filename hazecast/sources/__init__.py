"""Readers and writers: input tables, landed responses, CSV, keyed tables and the feature store."""
