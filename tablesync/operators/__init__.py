"""Schema-agnostic table operators: merges, dimensions, ordering, graphs and similarity."""
