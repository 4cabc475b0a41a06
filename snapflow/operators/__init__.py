"""Relational operators: change capture, sequencing, schema conforming, windows and matching joins."""
