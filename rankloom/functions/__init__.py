"""Column expressions for batch and streaming queries. None of them triggers a shuffle or an action."""
