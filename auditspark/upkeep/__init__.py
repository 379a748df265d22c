"""Retention of log tables, log-folder compaction and archive expiry."""
