-- Per loan, the number of dates paid above zero but below the EMI.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04'), pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'),
days AS (SELECT LoanID, CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END AS d, sum(CAST(PaymentAmount AS DECIMAL(18,2))) AS t FROM pay GROUP BY ALL)
SELECT x.LoanID, CAST(count(DISTINCT x.d) AS BIGINT) AS PartitialPymntDaysCnt FROM days x JOIN loans l ON l.LoanID = x.LoanID
WHERE x.d IS NOT NULL AND x.t > 0 AND x.t < CAST(l.EMIAmount AS DECIMAL(18,2)) GROUP BY x.LoanID
