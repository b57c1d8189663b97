"""Readers and writers: CSV, dated bronze folders, partitioned silver, catalog, metrics documents."""
