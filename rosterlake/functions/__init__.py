"""Column expressions for the league's rules, using only built-in Spark functions."""
