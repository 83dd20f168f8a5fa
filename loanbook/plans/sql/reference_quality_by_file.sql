-- Per landed file, rows lacking a usable payment reference.
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE PaymentReferenceNumber = '') AS empty_refs,
  count(*) FILTER (WHERE PaymentReferenceNumber IS NULL) AS null_refs,
  count(*) FILTER (WHERE regexp_full_match(PaymentReferenceNumber, '\s+')) AS blank_refs,
  (count(*) FILTER (WHERE PaymentReferenceNumber = '') + count(*) FILTER (WHERE PaymentReferenceNumber IS NULL)
   + count(*) FILTER (WHERE regexp_full_match(PaymentReferenceNumber, '\s+'))) / count(*) AS share_missing
FROM repayment_records GROUP BY source_file
