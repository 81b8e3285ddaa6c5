"""Readers for the staging and warehouse tables and for CSV deliveries."""
