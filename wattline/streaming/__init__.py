"""Structured Streaming versions of the load jobs (drop folder, upsert, vintages, live mix)."""
