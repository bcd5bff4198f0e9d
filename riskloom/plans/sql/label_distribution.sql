-- Rows per non-null label value (only training rows carry a label).
SELECT TARGET, count(*) AS n FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
