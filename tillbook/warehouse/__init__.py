"""Warehouse tables and the loads that update them safely."""
