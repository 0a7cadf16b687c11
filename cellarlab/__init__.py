"""cellarlab: Spark jobs for a wine-testing lab and its prediction service.

The package turns raw lab exports, tasting panels, training-run logs, a model
registry and a scoring service's request/response logs into curated tables,
trained models, evaluation reports and streaming monitors.  Every job is a
DataFrame plan; Catalyst and the shuffle do the heavy lifting.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
