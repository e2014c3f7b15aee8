"""Standalone jobs for each step of the cash report, for tracing how a value is derived.

The steps call the same functions as the report and run over the full source tables. Row-level
steps preserve duplicate source rows so that their output can be reconciled with their input.
"""
