-- Loans and amount originated per month and loan type, one record per LoanID.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04'), one AS (SELECT LoanID, min((LoanAmount, OriginationDate, LoanType)) AS r FROM loans WHERE LoanID IS NOT NULL GROUP BY LoanID)
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(r[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(r[2], '%Y-%m-%d')::DATE END) AS DATE) AS month, r[3] AS LoanType, count(*) AS loans, CAST(sum(r[1]) AS BIGINT) AS amount FROM one GROUP BY ALL
