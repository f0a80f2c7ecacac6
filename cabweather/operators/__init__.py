"""DataFrame-level steps: fact and weather tables, joins, aggregates, checks, audits."""
