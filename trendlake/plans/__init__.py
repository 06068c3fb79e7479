"""Jobs: whole queries over a table root, composed from sources, operators and sinks."""
