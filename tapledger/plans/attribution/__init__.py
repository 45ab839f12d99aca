"""Ad attribution queries and comparisons of alternative attribution rules."""
