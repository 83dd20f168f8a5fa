-- Payments per loan type and difference between payment day and due day.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04'), pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00')
SELECT l.LoanType, CAST(day(CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) - l.MonthlyPaymentDay AS BIGINT) AS diff, count(*) AS payments, CAST(sum(CAST(p.PaymentAmount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM pay p JOIN loans l ON l.LoanID = p.LoanID WHERE CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END IS NOT NULL AND l.MonthlyPaymentDay IS NOT NULL GROUP BY ALL
