"""DataFrame operators: indexes, links, labels, purge rules and merges."""
