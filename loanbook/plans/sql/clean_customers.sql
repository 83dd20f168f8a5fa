-- Latest customer file cleaned: capitalized names, location split, repeats removed.
WITH cust AS (SELECT DISTINCT CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName, CustomerLocation.City AS City,
  CustomerLocation.State AS State, CustomerLocation.Country AS Country FROM borrower_snapshots WHERE load_date = DATE '2024-06-04') SELECT * FROM cust ORDER BY CustomerID NULLS FIRST
