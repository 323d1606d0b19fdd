"""Table readers and text, key/value and sequence-file sources and sinks."""
