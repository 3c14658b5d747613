"""Readers and writers: stored tables, the message topic, the post archive and the count logs."""
