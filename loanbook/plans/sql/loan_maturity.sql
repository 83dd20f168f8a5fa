-- Maturity of every loan: origination plus the term in years.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04') SELECT DISTINCT LoanID, OriginationDate, LoanTerm,
  CAST(CASE WHEN regexp_full_match(OriginationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(OriginationDate, '%Y-%m-%d')::DATE END + to_years(CAST(LoanTerm AS INTEGER)) AS DATE) AS maturity FROM loans
