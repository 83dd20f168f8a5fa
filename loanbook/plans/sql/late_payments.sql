-- Every payment after its loan's due day of month, with days late and daily penalty.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04'), pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00')
SELECT l.BorrowerID, p.LoanID, CAST(day(CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) - l.MonthlyPaymentDay AS BIGINT) AS PaymentLateDays, l.EMIAmount,
  CAST(CAST(l.EMIAmount AS DECIMAL(18,2)) * 0.025 AS DOUBLE) AS Penalty
FROM pay p JOIN loans l ON l.LoanID = p.LoanID WHERE day(CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) - l.MonthlyPaymentDay > 0
