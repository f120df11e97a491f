"""Warehouse reports, the dashboard built from them, and a SQL entry point."""
