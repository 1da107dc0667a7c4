"""Core analytics, implemented as DataFrame-to-DataFrame transformations.

Inputs are expected to have passed through ``claimrisk.schemas.conform_to_schema``: cast to the schema
types, with NaN replaced by null. String comparisons are always exact, and a claim is excluded from
any rule that requires a value it is missing.
"""
