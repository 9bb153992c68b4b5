"""Data sources and sinks: input tables, delimited feeds and the output warehouse."""
