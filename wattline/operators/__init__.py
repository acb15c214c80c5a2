"""DataFrame operators: vintages, lookups and tagging, validation, cell reshaping, merges."""
