"""Commission settlement for a fleet of form-printing kiosks, on Apache Spark."""

from kioskledger.terms import STANDING_TERMS, Contract, Terms

__all__ = ["STANDING_TERMS", "Contract", "Terms"]
