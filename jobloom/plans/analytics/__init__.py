"""Reports on demand, pay, skills, employers and trends. Each takes a full or filtered warehouse.

Counts are aggregated by id before names are joined, so partial aggregation reduces a skewed skill, country or
employer key to one row per task before any shuffle. Ties are always broken by name, in ascending code point order.
"""
