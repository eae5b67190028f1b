"""Composite jobs, and entry points that run one query over a folder of tables."""
