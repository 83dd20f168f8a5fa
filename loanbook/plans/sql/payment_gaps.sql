-- Longest stretch between consecutive distinct positive payment dates per loan.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records), d AS (SELECT DISTINCT LoanID, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d FROM pay WHERE LoanID IS NOT NULL AND CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END IS NOT NULL AND PaymentAmount > 0),
g AS (SELECT LoanID, lag(d) OVER (PARTITION BY LoanID ORDER BY d) AS s, d FROM d)
SELECT LoanID, CAST(max(date_diff('day', s, d)) AS INTEGER) AS longest_gap, arg_min(s, (-date_diff('day', s, d), s)) AS gap_start FROM g WHERE s IS NOT NULL GROUP BY LoanID
