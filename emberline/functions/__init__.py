"""Column-expression helpers shared by the operators and jobs."""
