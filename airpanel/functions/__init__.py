"""Column-level building blocks: geodesy, parsing, rule tables, time parts."""
