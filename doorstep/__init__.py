"""Turns stored crawls of a property-listing site into clean tables, reports and models."""

from doorstep.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
