"""Column-level building blocks: JSON field access, code coercion, projection, time."""
