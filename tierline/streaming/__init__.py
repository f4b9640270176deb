"""Incremental loading with saved progress and micro-batch change capture."""
