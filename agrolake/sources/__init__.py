"""Readers and writers: stored parquet tables, CSV handoff folders, file-tree
listings and the weather API."""
