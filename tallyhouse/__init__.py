"""Tallyhouse: a consumer-goods sales warehouse on Spark, from branch workbooks to validated reports."""
