"""Readers and writers: landed crawl data, the comments table, message topics and exports."""
