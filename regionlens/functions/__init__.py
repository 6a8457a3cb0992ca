"""Column expressions shared by the operators: text parsing, arithmetic,
calendar helpers and hashtag predicates.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""
