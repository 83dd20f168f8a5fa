-- Loans whose instalments over the term cannot repay the amount.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04')
SELECT LoanID, LoanAmount, EMIAmount, LoanTerm, CAST(LoanAmount - CAST(EMIAmount AS DECIMAL(18,2)) * 12 * LoanTerm AS DOUBLE) AS shortfall FROM loans
WHERE EMIAmount IS NOT NULL AND LoanTerm IS NOT NULL AND LoanAmount IS NOT NULL AND CAST(EMIAmount AS DECIMAL(18,2)) * 12 * LoanTerm < LoanAmount
