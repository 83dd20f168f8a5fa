-- Active history rows past maturity still recorded as Active.
SELECT LoanID, BorrowerID, EndDate, CAST(date_diff('day', CAST(timezone('UTC', EndDate) AS DATE), DATE '2024-06-01') AS INTEGER) AS days_overdue
FROM loan_history WHERE ActiveInd = 'Y' AND LoanStatus = 'Active' AND EndDate < TIMESTAMPTZ '2024-06-01 00:00:00+00'
