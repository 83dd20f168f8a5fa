-- Per borrower: payments, share late, partial days and days since the last payment.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04'), pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'), v AS (SELECT *, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d FROM pay WHERE CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END IS NOT NULL),
pairs AS (SELECT l.BorrowerID, l.LoanID, day(v.d) - l.MonthlyPaymentDay AS late, v.d FROM v JOIN loans l ON l.LoanID = v.LoanID WHERE l.BorrowerID IS NOT NULL),
days AS (SELECT LoanID, d, sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS t FROM v GROUP BY ALL),
partial AS (SELECT x.LoanID, count(DISTINCT x.d) AS n FROM days x JOIN loans l ON l.LoanID = x.LoanID WHERE x.t > 0 AND x.t < CAST(l.EMIAmount AS DECIMAL(18,2)) GROUP BY x.LoanID),
per_b AS (SELECT b.BorrowerID, sum(p.n) AS n FROM (SELECT DISTINCT BorrowerID, LoanID FROM loans WHERE BorrowerID IS NOT NULL) b JOIN partial p ON p.LoanID = b.LoanID GROUP BY ALL)
SELECT a.BorrowerID, count(*) AS payments, count(*) FILTER (WHERE late > 0) / count(*) AS late_share, CAST(coalesce(any_value(pb.n), 0) AS BIGINT) AS partial_days,
  CAST(date_diff('day', max(a.d), DATE '2024-06-04') AS INTEGER) AS days_since_last
FROM pairs a LEFT JOIN per_b pb ON pb.BorrowerID = a.BorrowerID GROUP BY a.BorrowerID
