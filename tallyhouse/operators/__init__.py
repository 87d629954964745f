"""Reusable DataFrame operators for cleaning, staging, loading, and skew-tolerant joins and ordering."""
