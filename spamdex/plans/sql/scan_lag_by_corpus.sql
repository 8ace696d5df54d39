-- Rows, rows scanned over 72 hours after modification, and the largest lag, per corpus.
SELECT corpus, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(scanned_at) - epoch_us(modified_at) > 259200000000) AS n_late,
       max((epoch_us(scanned_at) - epoch_us(modified_at)) / 3600000000.0)::DOUBLE AS max_lag_hours
FROM mail_files
GROUP BY corpus
