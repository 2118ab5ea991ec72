"""Incremental, restartable maintenance of history."""
