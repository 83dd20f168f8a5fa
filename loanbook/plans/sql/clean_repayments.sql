-- All repayment records, repeats removed, empty references made NULL.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records) SELECT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, CASE WHEN PaymentReferenceNumber = '' THEN NULL ELSE PaymentReferenceNumber END AS PaymentReferenceNumber FROM pay
