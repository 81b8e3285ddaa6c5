"""Generic relational operators the loads, checks and reports are built from."""
