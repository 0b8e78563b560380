"""Sources: collections, text files, keyed logs, change streams, remote tables,
and the codecs that turn message bytes into typed columns."""
