"""DataFrame operators: running state, windows, watermarks, relational helpers and replays."""
