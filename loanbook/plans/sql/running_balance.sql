-- Principal still owed after each payment, in payment-date order.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'), amounts AS (SELECT DISTINCT LoanID, LoanAmount FROM loan_snapshots WHERE load_date = DATE '2024-06-04'),
v AS (SELECT *, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d FROM pay WHERE CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END IS NOT NULL)
SELECT a.LoanID, a.LoanAmount, v.d AS PaymentDate, v.PaymentAmount, v.PrincipalPayment,
  CAST(a.LoanAmount - (SELECT sum(CAST(w.PrincipalPayment AS DECIMAL(18,2))) FROM v w WHERE w.LoanID = v.LoanID AND w.d <= v.d) AS DOUBLE) AS balance_after
FROM v JOIN amounts a ON a.LoanID = v.LoanID
