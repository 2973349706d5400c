"""Readers and writers: input tables, manifests, legacy formats and job outputs."""
