-- References used by two or more distinct payment records.
WITH pay AS (SELECT DISTINCT LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM repayment_records), r AS (SELECT regexp_replace(PaymentReferenceNumber, '^\s+|\s+$', '', 'g') AS reference, LoanID FROM pay)
SELECT reference, count(*) AS records, count(DISTINCT LoanID) AS loans FROM r WHERE reference <> '' GROUP BY reference HAVING count(*) >= 2
