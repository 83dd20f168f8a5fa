-- Late payments, days and penalty per payment month and loan type.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04'), pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'),
late AS (SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) AS DATE) AS month, l.LoanType, day(CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) - l.MonthlyPaymentDay AS d, l.EMIAmount
         FROM pay p JOIN loans l ON l.LoanID = p.LoanID WHERE day(CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) - l.MonthlyPaymentDay > 0)
SELECT month, LoanType, count(*) AS late_payments, CAST(sum(d) AS BIGINT) AS late_days, CAST(sum(CAST(EMIAmount AS DECIMAL(18,2)) * 0.025 * d) AS DOUBLE) AS penalty FROM late GROUP BY ALL
