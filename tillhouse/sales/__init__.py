"""Unified store, catalog and web sales lines, enriched with customer, item and date attributes."""
