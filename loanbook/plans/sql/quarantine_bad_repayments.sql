-- Every distinct repayment record with the first rule it breaks.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records)
SELECT *, CASE WHEN LoanID IS NULL OR regexp_full_match(LoanID, '\s*') THEN 'null_loan' WHEN CASE WHEN regexp_full_match(PaymentDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(PaymentDate, '%Y-%m-%d')::DATE END IS NULL THEN 'bad_date'
  WHEN PaymentAmount IS NULL OR PrincipalPayment IS NULL THEN 'null_amount' WHEN PaymentAmount < 0 THEN 'negative_amount' END AS rule FROM pay
