"""Query plans: the jobs built from the graph operators."""
