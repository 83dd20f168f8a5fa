-- Loans of the latest load never paid, with their age in months.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04')
SELECT LoanID, BorrowerID, LoanStatus, LoanAmount, OriginationDate,
  CAST((2024 - year(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END)) * 12 + (6 - month(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END)) - CASE WHEN day(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END) > 4 THEN 1 ELSE 0 END AS INTEGER) AS months_since_origination
FROM loans l WHERE LoanID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM repayment_records r WHERE r.LoanID = l.LoanID AND r.landed_at < TIMESTAMPTZ '2024-06-04 00:00:00+00')
