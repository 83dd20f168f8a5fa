-- Payments whose loan id matches no loan of any load.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records)
SELECT p.*, CASE WHEN p.LoanID IS NULL THEN 'null_loan' ELSE 'unknown_loan' END AS reason FROM pay p
WHERE p.LoanID IS NULL OR NOT EXISTS (SELECT 1 FROM loan_snapshots l WHERE l.LoanID = p.LoanID)
