"""Exact sales analytics based on the values recorded on ticket lines.

Unless documented otherwise, each job covers all stores and dates, excludes lines with a canceled
or null status, deduplicates lines, and aggregates each currency separately.
"""
