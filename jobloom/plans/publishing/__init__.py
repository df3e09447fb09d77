"""Warehouse outputs: SQL views, the star schema, dashboard documents, report datasets and findings."""
