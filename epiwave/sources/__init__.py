"""Readers of the raw inputs and writers of snapshots and external sinks."""
