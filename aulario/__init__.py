"""Consolidate and analyse school records with Spark."""

from aulario.session import start_session
from aulario.settings import Settings

__all__ = ["Settings", "start_session"]
