"""Batch jobs that compose operators into steps that persist their results and are safe to rerun."""
