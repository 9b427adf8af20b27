"""Batch jobs over the stored tables: listings, facets, recommendations,
documents, tagging, merges and event aggregates."""
