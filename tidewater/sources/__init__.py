"""Typed sources: table catalog, schema alignment and checked loads."""
