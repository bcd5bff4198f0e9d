-- Default rate in percent over labelled rows.
SELECT avg(TARGET::DOUBLE) * 100 AS rate_pct FROM application_train WHERE TARGET IS NOT NULL
