"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from normcraft.operators.graph import components

__all__ = ["components"]
