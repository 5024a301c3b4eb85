"""Column building blocks: exact identifiers, deny-list projection, tags, key predicates, type families."""
