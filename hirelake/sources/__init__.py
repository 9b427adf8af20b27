"""Readers for the stored tables, the raw feeds and the tag dictionary."""
