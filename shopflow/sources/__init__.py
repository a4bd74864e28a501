"""Readers and writers: landed tables, topic folders, keyed tables, quarantine."""
