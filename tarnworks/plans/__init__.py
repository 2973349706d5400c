"""Declarative job specifications: table layouts, read filters and run bounds."""
