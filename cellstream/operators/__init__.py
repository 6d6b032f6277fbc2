"""DataFrame operators over logs, offsets and cell tables."""
