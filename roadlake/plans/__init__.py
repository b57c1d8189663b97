"""End-to-end jobs over a lake, and query entry points over a folder of input tables."""
