"""Logical plans of the warehouse jobs: loads, checks, reports and KPIs."""
