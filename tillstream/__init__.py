"""Payment change streams on Spark: capture, enrichment, revenue windows, serving and analysis."""

__version__ = "0.1.0"
