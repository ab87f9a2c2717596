"""Analyses implemented as DataFrame-to-DataFrame transformations.

By convention, a ``lines`` argument holds raw order lines, and a ``sales`` argument holds the valid
lines with their ``amount`` and ``is_known`` columns, as returned by ``cleaning.sales``. Monetary
values stay decimal here so that sums are exact; the jobs cast them to double for reporting.
"""
