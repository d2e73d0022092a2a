"""Readers and writers at the edges of the jobs: stored tables, message
streams, CSV extracts, snapshots and topics."""
