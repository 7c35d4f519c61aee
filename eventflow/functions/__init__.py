"""Column-level parsing: fields, words, pairs, timed events, log documents and JSON."""
