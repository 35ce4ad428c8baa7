"""Feed scans and table sinks."""
