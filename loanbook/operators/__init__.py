"""DataFrame-to-DataFrame operators of the loan-servicing jobs."""
