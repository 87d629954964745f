"""Data quality rules, violation reports, audits and profiles."""
