"""Column expressions: strict JSON on variants, ISO-8601 instants, rule predicates."""
