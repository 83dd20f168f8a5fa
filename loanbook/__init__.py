"""loanbook: loan-servicing analytics on Spark DataFrames.

Reads customer, loan and repayment deliveries, cleans them, computes each loan's
principal left, late days, penalty and partial-payment days, and keeps a
versioned loan history current with type-2 merges and keyed upserts.
"""

__version__ = "0.1.0"
