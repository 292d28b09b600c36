"""Readers and writers: source files, message topics, keyed stores, snapshots and warehouse tables."""
