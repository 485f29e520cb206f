"""The transfer graph, with accounts as nodes and transfers as edges."""
