"""Composite plans: the league run and its publishing step."""
