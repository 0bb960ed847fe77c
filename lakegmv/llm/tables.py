"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from lakegmv.session import stored

__all__ = ["stored"]
