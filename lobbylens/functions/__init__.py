"""Column expressions: map-name rules, calendar parts, text predicates and lookups."""
