-- Summed late days and penalty owed per loan paid late.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04'), pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records WHERE landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00'),
late AS (SELECT p.LoanID, day(CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) - l.MonthlyPaymentDay AS d, l.EMIAmount FROM pay p JOIN loans l ON l.LoanID = p.LoanID
         WHERE day(CASE WHEN regexp_full_match(p.PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.PaymentDate, '%Y-%m-%d')::DATE END) - l.MonthlyPaymentDay > 0)
SELECT LoanID, max(EMIAmount) AS EMIAmount, CAST(CAST(max(EMIAmount) AS DECIMAL(18,2)) * 0.025 AS DOUBLE) AS Penalty, CAST(sum(d) AS BIGINT) AS LateEMIPaymntDaysCnt,
  CAST(CAST(max(EMIAmount) AS DECIMAL(18,2)) * 0.025 * sum(d) AS DOUBLE) AS TotalPenaltyPaid FROM late GROUP BY LoanID
