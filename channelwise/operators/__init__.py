"""DataFrame operators: copy groups, constraints, row numbering, count expansion."""
