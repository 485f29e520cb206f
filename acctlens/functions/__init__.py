"""Row-level expression builders. Each takes a SQL string, such as a column name, and returns SQL."""
