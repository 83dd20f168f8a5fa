-- Landed repayment files whose every distinct record already arrived in a strictly earlier file.
WITH r AS (
  SELECT DISTINCT source_file, landed_at, LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber
  FROM repayment_records),
pairs AS (
  SELECT a.source_file AS f, b.source_file AS g, a.LoanID, a.PaymentDate, a.PaymentAmount, a.PrincipalPayment, a.InterestPayment, a.PaymentReferenceNumber
  FROM r a JOIN r b ON b.landed_at < a.landed_at
   AND a.LoanID IS NOT DISTINCT FROM b.LoanID AND a.PaymentDate IS NOT DISTINCT FROM b.PaymentDate
   AND a.PaymentAmount IS NOT DISTINCT FROM b.PaymentAmount AND a.PrincipalPayment IS NOT DISTINCT FROM b.PrincipalPayment
   AND a.InterestPayment IS NOT DISTINCT FROM b.InterestPayment AND a.PaymentReferenceNumber IS NOT DISTINCT FROM b.PaymentReferenceNumber),
covered AS (
  SELECT f, count(*) AS covered FROM (SELECT DISTINCT f, LoanID, PaymentDate, PaymentAmount, PrincipalPayment, InterestPayment, PaymentReferenceNumber FROM pairs) GROUP BY f),
earlier AS (SELECT f, count(DISTINCT g) AS earlier_files FROM pairs GROUP BY f),
files AS (SELECT source_file, min(landed_at) AS landed_at, count(*) AS records FROM r GROUP BY source_file)
SELECT files.source_file, files.landed_at, files.records, e.earlier_files
FROM files JOIN covered c ON c.f = files.source_file AND c.covered = files.records JOIN earlier e ON e.f = files.source_file
WHERE files.records > 0
