-- Loans of the latest load whose borrower is unknown.
WITH loans AS (SELECT DISTINCT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loan_snapshots WHERE load_date = DATE '2024-06-04')
SELECT BorrowerID, EMIAmount, InterestRate, LoanAccountNumber, LoanAmount, LoanID, LoanStatus, LoanTerm, LoanType, MonthlyPaymentDay, OriginationDate FROM loans l WHERE l.BorrowerID IS NULL OR NOT EXISTS (SELECT 1 FROM borrower_snapshots b WHERE b.load_date = DATE '2024-06-04' AND b.CustomerID = l.BorrowerID)
