-- Payments dated after their loan matured.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records), m AS (SELECT DISTINCT LoanID, OriginationDate, LoanTerm, CAST(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END + to_years(CAST(LoanTerm AS INTEGER)) AS DATE) AS maturity
  FROM loan_snapshots WHERE load_date = DATE '2024-06-04')
SELECT p.LoanID, CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END AS PaymentDate, p.PaymentAmount, m.maturity, CAST(date_diff('day', m.maturity, CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) AS INTEGER) AS days_after
FROM pay p JOIN m ON m.LoanID = p.LoanID WHERE m.maturity IS NOT NULL AND CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END > m.maturity
