"""Scans and sinks: dated access logs, raw JSON log lines, text files and the key-value store."""
