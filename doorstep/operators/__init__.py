"""Storage-agnostic DataFrame transformations.

The data may be heavily skewed towards a single run, listing, agent or district. ``latest``,
``joins``, ``ordering``, ``quantiles`` and ``components`` are the building blocks that distribute
such hot keys across many tasks.
"""
