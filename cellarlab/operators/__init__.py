"""Reusable DataFrame operators: dedupe, exact medians, interval joins, linear fits, metrics."""
