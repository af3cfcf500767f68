"""Column expressions shared by operators, reports and models."""

from tripkit.functions import features
from tripkit.functions.features import round_half_up

__all__ = ["features", "round_half_up"]
