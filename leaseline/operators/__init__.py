"""DataFrame operators: cleaning rules, numbering, joins, profiles, gates, star schema and reports."""
