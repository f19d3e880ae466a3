"""DataFrame operators: preparation, joins, daily aggregates, reports, audits."""
