"""Generic DataFrame operators: lookups without hot tasks, rollups, ranking, paging."""
