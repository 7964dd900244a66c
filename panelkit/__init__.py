"""Build base tables, propensity models and reports from a bank's monthly client panel with Spark."""

from panelkit.campaign import Campaign

__all__ = ["Campaign"]
