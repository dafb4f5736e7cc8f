"""Data sources and sinks, including tables, media folders and topics."""
