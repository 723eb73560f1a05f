"""Relational building blocks the models compose."""
