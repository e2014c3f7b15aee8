"""Approximate metrics from mergeable sketches, and deterministic sampling."""
