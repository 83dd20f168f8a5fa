-- Customers whose location changed between consecutive loads.
WITH cs AS (SELECT DISTINCT load_date, CustomerID, array_to_string(list_transform(string_split(lower(CustomerName), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS CustomerName, CustomerLocation.City AS City,
  CustomerLocation.State AS State, CustomerLocation.Country AS Country FROM borrower_snapshots), one AS (SELECT load_date, CustomerID, any_value(City) AS City, any_value(State) AS State, any_value(Country) AS Country
  FROM cs WHERE CustomerID IS NOT NULL GROUP BY ALL HAVING count(*) = 1)
SELECT n.load_date, n.CustomerID, o.City AS old_city, o.State AS old_state, o.Country AS old_country, n.City AS new_city, n.State AS new_state, n.Country AS new_country
FROM one n JOIN one o ON o.CustomerID = n.CustomerID AND o.load_date = n.load_date - INTERVAL 1 DAY
WHERE n.load_date > DATE '2024-06-01' AND NOT (n.City IS NOT DISTINCT FROM o.City AND n.State IS NOT DISTINCT FROM o.State AND n.Country IS NOT DISTINCT FROM o.Country)
