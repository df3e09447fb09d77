"""Streaming jobs that update tables as pages and dumps arrive.

No job uses a watermark, so late records are never dropped. Results depend only on the set of rows received,
not on arrival order, micro-batch boundaries or restarts.
"""
