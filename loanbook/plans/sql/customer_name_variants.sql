-- Customers whose name arrives in spellings differing only in case or spacing.
WITH n AS (SELECT DISTINCT load_date, CustomerID, CustomerName FROM borrower_snapshots WHERE CustomerID IS NOT NULL AND CustomerName IS NOT NULL)
SELECT load_date, CustomerID, trim(regexp_replace(lower(CustomerName), '\s+', ' ', 'g')) AS normalized, count(*) AS variants FROM n GROUP BY ALL HAVING count(*) >= 2
