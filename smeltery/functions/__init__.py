"""Row-level cleaning rules as ``Column`` expressions, using only built-in Spark functions."""
