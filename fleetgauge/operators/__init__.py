"""General-purpose DataFrame operators that handle data skew, where one series holds most of the rows."""
