"""Multi-step jobs that write tables: nightly ingest, front-page snapshot."""
