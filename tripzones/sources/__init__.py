"""Readers and writers: trip tables, monthly files, text formats, zone shapes, results."""
