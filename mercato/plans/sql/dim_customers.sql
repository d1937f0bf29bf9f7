-- Customer dimension: members with a SHA-256 id pseudonym, plus the anonymous customer 0.
SELECT member_id, sha256(member_id::VARCHAR) AS member_hash, registered_on, city, gender, age_band,
       preferred_channel, is_active, last_purchase_on, tenure_days
FROM members
UNION ALL
SELECT 0, sha256('0'), NULL::DATE, 'No informado', 'No informado', 'No informado', 'No informado',
       TRUE, NULL::DATE, 0
