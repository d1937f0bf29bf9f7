-- Loads more than 30% away from the mean of the table's up to seven previous loads.
WITH e AS (
    SELECT *, avg(rows_loaded) OVER (PARTITION BY table_name ORDER BY loaded_at, load_id
                                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS expected
    FROM load_volumes
), d AS (
    SELECT *, CASE WHEN expected IS NOT NULL AND expected <> 0
                   THEN 100.0 * abs(rows_loaded - expected) / expected END AS deviation_pct
    FROM e
)
SELECT load_id, table_name, run_id, rows_loaded, expected::DOUBLE AS expected, deviation_pct::DOUBLE AS deviation_pct,
       COALESCE(deviation_pct > 30.0, FALSE) AS flagged
FROM d
