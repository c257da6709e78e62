-- Customers with card movements in a month, split by how long ago the last one was.
-- MONTH: booking month; DAYS: most days since the last movement of an active customer; AS_OF: day of the report.

CREATE TEMPORARY VIEW last_transactions AS
SELECT customer_id, max(posted_at) AS last_transaction
FROM card_movements
WHERE month_key = :MONTH
GROUP BY customer_id;

CREATE TEMPORARY VIEW inactive AS
SELECT * FROM last_transactions
WHERE datediff(to_date(CAST(:AS_OF AS STRING), 'yyyyMMdd'), last_transaction) > :DAYS;

CREATE TEMPORARY VIEW active AS
SELECT * FROM last_transactions
WHERE datediff(to_date(CAST(:AS_OF AS STRING), 'yyyyMMdd'), last_transaction) <= :DAYS;
