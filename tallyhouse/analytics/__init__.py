"""Analytics on the staging models that supplement the published reports."""
