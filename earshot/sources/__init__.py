"""Typed readers, table storage and the warehouse directory layout."""
