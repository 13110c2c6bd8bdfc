"""Readers and writers: tables, match files, game logs, post logs, CSV exports and sinks."""
