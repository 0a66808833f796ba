"""Streaming jobs that keep tables up to date as files and updates arrive.

Shops restate data that is weeks old, so these streams accept arbitrarily late rows and use no
watermark. Results are independent of arrival order, duplicate rows and micro-batch boundaries.
"""
