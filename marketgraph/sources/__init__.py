"""Readers and writers: tables, line streams, the event history and graph snapshots."""
