"""Table builders and relational building blocks: dimensions, the arrivals fact,
size-checked lookups, quality gates and record revisions."""
