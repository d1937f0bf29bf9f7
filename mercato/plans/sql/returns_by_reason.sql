-- Returns, units and refunds per reason label and non-null return status.
SELECT reason, return_status, count(DISTINCT return_id)::BIGINT AS returns,
       sum(returned_quantity)::BIGINT AS units, sum(refund)::DECIMAL(18, 2) AS refund
FROM fact_returns WHERE return_status IS NOT NULL GROUP BY reason, return_status
