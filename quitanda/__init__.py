"""Marketplace analytics on Spark: from raw order exports to business reports."""

from quitanda.config import ComplaintRule, Rules
from quitanda.marketplace import Marketplace
from quitanda.schemas import InputError
from quitanda.session import build_session

__all__ = ["ComplaintRule", "InputError", "Marketplace", "Rules", "build_session"]
